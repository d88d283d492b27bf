import random

import numpy as np

from quayside.llm.pieces import PieceModel, decode_documents, encode_documents, model_file


def test_ids_equal_the_library_and_decode_to_the_text(spark, odd_docs, make_text):
    model, rng = PieceModel(model_file()), random.Random(2)
    texts = ["".join(rng.choice("aabbcdethin  \n\té梦🤣\x00123.,") for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    texts += [make_text(4, 500), " " * 70, "x" * 300]
    ids = model.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == model.library.encode(texts)
    assert [model.decode(x) for x in ids] == texts
    rows = sorted((r.doc_id, r.text) for r in decode_documents(encode_documents(odd_docs)).collect())
    assert rows == sorted((r.doc_id, r.text or "") for r in odd_docs.collect() if r.doc_id is not None)
