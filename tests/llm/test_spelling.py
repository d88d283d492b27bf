import random

from quayside.llm.spelling import letter_runs, near_words, spelling_variants, word_counts


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _words(seed, n, alphabet="abeñß", lengths=(1, 9)):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(*lengths))) for _ in range(n)})


def test_near_words_match_brute_force_in_one_cell_and_in_many(spark):
    words = _words(1, 900) + ["z" * 300, "z" * 301, "z" * 150 + "y" + "z" * 149]
    want = {(a, b) for a in words for b in words if a != b and _near(a, b)}
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    for cell_words, sample in ((10**6, 100), (20, 500), (1, 50)):
        got = [tuple(r) for r in near_words(df, cell_words, sample).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_variants_follow_forms_to_the_last(spark):
    rng = random.Random(2)
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in _words(3, 500, "abc", (3, 7))}
    counts |= {"harbour": 5000, "harbor": 300, "harbr": 4, "habor": 30, "alone": 9}
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    form = {}
    for w, n in counts.items():
        near = sorted((-counts[x], x) for x in counts if _near(w, x))
        usual = near[0] if near and -near[0][0] >= 10 * n else None
        form[w] = usual and usual[1]
        assert got[w][0] == form[w] and got[w][2:] == (n, len(near), usual and -usual[0])
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        assert got[w][1] == root
    assert got["harbr"][:2] == ("harbor", "harbour") and got["alone"][:2] == (None, "alone")


def test_words_of_odd_documents(spark, odd_docs):
    words = letter_runs(odd_docs).select("word").distinct().collect()
    assert words and all(w.word and w.word == w.word.translate({c: c + 32 for c in range(65, 91)}) for w in words)
    docs = spark.createDataFrame([("Écho ÉCHO x9Échos",), (None,), ("",), ("ABC abc-aBc",)], "text string")
    assert {tuple(r) for r in word_counts(letter_runs(docs), 3, 1).collect()} == {("Écho", 2), ("Échos", 1), ("abc", 3)}
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
