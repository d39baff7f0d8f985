import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tableshift.llm import packed_ids

TEXTS = [None, "", "  ", "Plain words, and more.", "don't<|endoftext|>stop", "É́ü 日本 語 \x1c İ", "same", "same", "long " * 9000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31])
def test_ids_unpack_to_themselves(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    data = packed_ids.pack(ids, bits)
    assert len(data) == (1001 * bits + 7) // 8
    assert packed_ids.unpack(data, bits, 1001).tolist() == ids.tolist()


def test_any_stretch_of_a_file_can_be_read():
    draw = np.random.default_rng(5)
    sizes = np.array([0, 3, 30_000, 0, 1, 8192])
    ids = draw.integers(0, 1 << 15, sizes.sum()).astype(np.uint32)
    file = io.BytesIO()
    file.close = lambda: None
    writer = packed_ids.PackedWriter(file, 15)
    writer.add(np.array([1, 2, 3]), np.array([True, False, True]), sizes[:3], ids[:30_003])
    writer.add(np.array([4, 5, 6]), np.ones(3, bool), sizes[3:], ids[30_003:])
    writer.close()
    found = packed_ids.PackedFile(pa.BufferReader(file.getvalue()))
    for start, end in [(0, 0), (0, len(ids)), (8191, 8193), (8192, 16384), (38_000, len(ids))]:
        assert found.ids(start, end).tolist() == ids[start:end].tolist()
    names, known, borders = found.documents(0, 6)
    assert names.tolist() == [1, 2, 3, 4, 5, 6] and known.tolist() == [True, False, True, True, True, True]
    assert np.diff(borders).tolist() == sizes.tolist()
    names, known, borders = found.documents(2, 5)
    assert names.tolist() == [3, 4, 5] and borders.tolist() == [3, 30_003, 30_003, 30_004]
    with pytest.raises(ValueError):
        packed_ids.PackedFile(pa.BufferReader(bytes(100)))


def test_documents_come_back_in_order_with_the_ids_of_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rows = [(3 * i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (6, "again", "x"), (6, "again", "x")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)
    found = packed_ids.read_ids(packed_ids.write_ids(docs, vocabulary, 1)).orderBy("start").collect()
    start, want = 0, {}
    for doc_id, text, _ in rows:
        want.setdefault(doc_id, []).append(library.encode(text or "", add_special_tokens=False).ids + [1])
    assert [r.id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    for r in found:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        want[r.id].remove(ids)
        assert r.start == start and r.n_tokens == len(ids)
        start += len(ids)


def test_every_document_is_checked_against_the_library(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    library, start = Tokenizer.from_file(vocabulary), 0
    for r in packed_ids.pack_documents(spark, str(tmp_path)).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert tuple(r) == (r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table_gives_no_files(spark, vocabulary):
    files = packed_ids.write_ids(spark.createDataFrame([], "doc_id long, text string"), vocabulary, 1)
    assert files.count() == 0
    assert packed_ids.read_ids(files).count() == 0
