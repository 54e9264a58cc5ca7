"""Tests for token files, using whole-document tokenization as the reference."""

import json
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pytest
from tokenizers import Tokenizer

from condolake.llm import token_files
from condolake.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from condolake.llm.token_files import (
    MANIFEST,
    TokenShard,
    read_token_files,
    write_token_files,
)
from condolake.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "id_type"),
    [(WORD_TOKENIZER, True, 1, "<u2"), (BYTE_TOKENIZER, False, 2**32 - 1, "<u4")],
)
def test_token_files_contain_all_documents_in_id_order(
    spark, tmp_path, name, by_word, end_id, id_type
):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 9, "bb") for _ in range(40)),
    ]
    ids = [None, *sorted(rng.sample(range(-(2**40), 2**40), len(texts) - 1))]
    rows = [*zip(ids, texts, strict=True), (ids[-1], texts[-1])]
    ids, texts = zip(*rng.sample(rows, len(rows)), strict=True)
    docs_df = documents(spark, texts, ids)
    output_dir = tmp_path / "token files"
    write_token_files(
        docs_df,
        str(output_dir),
        get_tokenizer_path(name),
        end_id,
        by_word=by_word,
        shards=5,
    )

    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    expected_ids = [
        [*encode(text or "", add_special_tokens=False).ids, end_id] for _, text in rows
    ]
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected_ids
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected_ids))
    )

    token_bytes = b"".join(
        path.read_bytes() for path in sorted(output_dir.glob("*.bin"))
    )
    assert np.frombuffer(token_bytes, id_type).tolist() == sum(expected_ids, [])
    last_shard_id = json.loads((output_dir / MANIFEST).read_text())["shards"][-1][
        "shard"
    ]
    shard = TokenShard(str(output_dir), last_shard_id, id_type)
    assert isinstance(shard.ids, np.memmap)
    assert shard[len(shard) - 1].tolist() == expected_ids[-1]


def test_shard_uses_range_reads_when_memory_mapping_is_unavailable(
    spark, tmp_path, monkeypatch
):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, generate_text(Random(0), 500)])
    write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 1, shards=1
    )
    local_shard = TokenShard(str(tmp_path), 0, "<u2")

    filesystem = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path), pyarrow.fs.LocalFileSystem()
    )
    monkeypatch.setattr(token_files, "_resolve", lambda *_: (filesystem, "shard-00000"))
    remote_shard = TokenShard("store://tokens", 0, "<u2")
    assert not isinstance(remote_shard.ids, np.ndarray)
    assert len(remote_shard.ids) == len(local_shard.ids)
    assert [ids.tolist() for ids in remote_shard] == [
        local_shard[n].tolist() for n in range(docs_df.count())
    ]


def test_failed_atomic_write_leaves_no_file(tmp_path):
    writer = token_files._atomic_write(
        pyarrow.fs.LocalFileSystem(), f"{tmp_path}/shard.bin"
    )
    with pytest.raises(ConnectionError), writer as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.iterdir())


def test_rejects_incompatible_tokenizer_and_non_empty_output_dir(spark, tmp_path):
    docs_df = documents(spark, ["a"])
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            docs_df, str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), 1, by_word=True
        )
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 1)


@pytest.mark.parametrize(("max_bytes", "again"), [(1000, []), (0, ["ab"])])
def test_word_cache_reencodes_only_when_capacity_is_exceeded(max_bytes, again):
    cache, cache_misses = WordCache(max_bytes), []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    first_result = cache.encode(pa.array([["ab", "", "ab"], []]), encode_as_bytes)
    assert first_result.to_pylist() == [[97, 98, 97, 98], []]
    assert cache.encode(pa.array([["c", "ab"]]), encode_as_bytes).to_pylist() == [
        [99, 97, 98]
    ]
    assert cache_misses == ["ab", "", "c", *again]
