import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm.packing import WINDOWS, deal, pack, pack_documents
from quayside.llm.storage import fresh_folder
from quayside.llm.token_files import DamagedFile, read_frames, read_token_files, write_token_files
from quayside.llm.tokens import WordEncoder, vocabulary_file


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(vocabulary_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_word_by_word_equals_whole_texts(plain, make_text):
    rng = random.Random(0)
    texts = ["".join(rng.choice(" \n\t ab'.1\x1c\x85　é") for _ in range(rng.randint(0, 9))) for _ in range(5000)]
    texts += ["a<|endoftext|> b  <|endoftext|>", "don't  've 's", "  a", "a \n b ", make_text(1, 300), "x" * 5000]
    small = WordEncoder(vocabulary_file(), most_words=100)
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        assert [_ids(x) for x in small.encode(part)] == [plain(t) for t in part]


def test_windows_are_full_and_hold_every_token_once():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.choice([1, 3, rng.randint(1, 300), rng.randint(1, 9000), 2048]) for _ in range(rng.randint(0, 60))]
        packed = pack(lengths)
        assert all(sum(p[0] for p in pieces) == window and window & (window - 1) == 0 for window, pieces in packed)
        pieces = sorted((doc, start, length) for _, found in packed for length, doc, start in found)
        at = {k: 0 for k in range(len(lengths))}
        for doc, start, length in pieces:
            assert start == at[doc] and length > 0
            at[doc] += length
        assert list(at.values()) == lengths
        steps = deal([w for w, _ in packed], 8192)
        sizes = [sum(w for (w, _), s in zip(packed, steps) if s == k) for k in set(steps)]
        assert not sizes or max(sizes) - min(sizes) <= WINDOWS[0]


def test_packed_documents(spark, odd_docs, plain):
    rows = pack_documents(odd_docs.repartition(3)).collect()
    documents = [(r.doc_id, [*plain(r.text), 1]) for r in odd_docs.collect() if r.doc_id is not None]
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in documents)
    texts = dict(documents)
    for r in rows:
        assert _ids(r.ids) == texts[r.doc_id][r.start : r.start + r.length] and r.doc_tokens == len(texts[r.doc_id])
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    assert pack_documents(odd_docs.limit(0)).count() == 0


def test_files_hold_documents_in_order(spark, odd_docs, plain):
    files = write_token_files(odd_docs, fresh_folder(spark, "tokens"))
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    expected = sorted((r.doc_id, [*plain(r.text), 2]) for r in odd_docs.collect() if r.doc_id is not None)
    assert [(r.doc_id, _ids(r.ids)) for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) for _, ids in expected)])[:-1].tolist()
    none = write_token_files(odd_docs.limit(0), fresh_folder(spark, "tokens"))
    assert read_token_files(none).count() == 0


def test_single_documents_and_damage(spark, scratch):
    from quayside.llm.token_files import FrameWriter

    writer = FrameWriter(f"{scratch}/x.zst", frame_bytes=64)
    content = {doc: np.arange(doc, 2 * doc, dtype="<u4").tobytes() for doc in range(1, 60, 2)}
    for doc, ids in content.items():
        writer.add(doc, ids)
    path = writer.close()[0]
    found = {int(d): x for docs, ids in read_frames(path, [0, 1, 2, 31, 59, 99]) for d, x in zip(docs, ids)}
    assert found == {doc: content[doc] for doc in (1, 31, 59)}
    opened = [len(docs) for docs, _ in read_frames(path, [31, 31])]
    assert opened == [1] and list(read_frames(path, [-5, 400])) == []
    import io

    import zstandard

    whole = zstandard.ZstdDecompressor().stream_reader(open(path, "rb"), read_across_frames=True)
    assert len(io.BufferedReader(whole).read()) > sum(map(len, content.values()))
    raw = bytearray(open(path, "rb").read())
    raw[-10] ^= 1  # a checksum of the last frame, changed on purpose
    open(path, "wb").write(raw)
    with pytest.raises(DamagedFile):
        list(read_frames(path))
