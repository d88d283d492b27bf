"""Table writes: the attendance table, the run log, monthly scorecards and payroll columns."""
