import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.token_store import TokenFile, WordEncoder, default_vocabulary, token_store, write_file


def test_encoder_equals_the_tokenizer_on_random_characters():
    tokenizer, encode = Tokenizer.from_file(default_vocabulary()), WordEncoder(default_vocabulary())
    random.seed(1)
    for _ in range(5000):
        text = "".join(random.choice("aB'sS!ß²İΣσ<|é́ﬁŉ٣\xad_~9 … \n中") for _ in range(random.randint(0, 12)))
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_any_other_vocabulary_gives_its_own_ids():
    path = os.path.join(os.path.dirname(default_vocabulary()), "byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_file(path), WordEncoder(path)
    assert WordEncoder(default_vocabulary()).wordwise and not encode.wordwise
    for text in ("", "Two  Words\n\tand MORE, isn't it?", "größer 中 12345 "):
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_store_holds_every_text_in_id_order(odd_documents, no_documents, tmp_path):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    got = token_store(odd_documents, f"file://{tmp_path}/tokens", default_vocabulary()).orderBy("start").collect()
    rows = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start = 0
    for r, g in zip(rows, got, strict=True):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (g.doc_id, g.start, g.n_tokens, g.ids_crc32) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_store(no_documents, f"file://{tmp_path}/none", default_vocabulary()).count() == 0


def test_reader_opens_only_wanted_frames_and_notices_damage():
    bodies = [np.arange(n, dtype="<u4") for n in (0, 5, 100_000, 3, 70_000, 1)]
    target = io.BytesIO()
    assert write_file(target, [(i, b.tobytes()) for i, b in enumerate(bodies)]) == (6, 170_009)
    data = bytearray(target.getvalue())
    data[int(TokenFile(io.BytesIO(data), len(data)).frames[1]["offset"]) + 20] ^= 255
    damaged = TokenFile(io.BytesIO(data), len(data))
    assert [ids.tolist() for _, ids in damaged.read([0, 1, 5])] == [[], [0, 1, 2, 3, 4], [0]]
    with pytest.raises(Exception, match=r"damaged|decompress"):
        list(damaged.read([2]))
