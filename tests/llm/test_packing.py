import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from soilbreath.llm.packing import pack, piece_lengths
from soilbreath.llm.tokenizing import BatchEncoder
from tests.llm.made_up import (
    make_documents,
    sorted_tuples,
    edge_case_rows,
    make_text,
    with_colliding_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("n_tokens", "lengths"), [(1, [1]), (8, [8]), (7, [4, 2, 1]), (21, [8, 8, 4, 1])]
)
def test_piece_lengths_follow_binary_decomposition(n_tokens, lengths):
    assert piece_lengths(n_tokens, 8) == lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("rare", [[], ["\u3000", "😀", "<|endoftext|>", "\U0010ffff"]])
def test_batch_encoder_matches_reference_tokenizer(name, rare):
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "'s",
        "'",
        "a",
        "Zoë",
        "é",
        "12",
        "!?",
    ]
    fragments += ["\x00", "\x1f", *rare]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    characters = map(chr, [*range(0x530), *range(0x2000, 0x2060)])
    texts += [f"a{c}1{c}!{c} {c}  {c}" for c in characters]
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    encoded = BatchEncoder(vocabulary_path(name).read_text()).encode(
        pa.array(texts, pa.binary())
    )
    for text, ids in zip(texts, encoded, strict=True):
        assert (
            ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


def test_sequences_contain_every_token_exactly_once(spark):
    rows = edge_case_rows() + [(i, make_text(i * 13, i)) for i in range(40)]
    docs = with_colliding_columns(
        make_documents(spark, rows), "start", "length", "bucket"
    )
    sequences = (
        pack(docs, str(vocabulary_path()), max_length=256)
        .orderBy("sequence_id")
        .collect()
    )

    tokenizer = Tokenizer.from_file(str(vocabulary_path()))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        ]
    actual = [
        (seq.doc_id, seq.doc_tokens, position, token)
        for seq in sequences
        for position, token in enumerate(
            np.frombuffer(seq.token_ids, "<u4").tolist(), seq.start
        )
    ]
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))
    assert all(
        len(seq.token_ids) == 4 * seq.length == 4 * 2**seq.bucket for seq in sequences
    )
    lengths = [seq.length for seq in sequences]
    assert lengths == sorted(lengths, reverse=True)
    assert lengths[0] == 256


def test_sequence_ids_do_not_depend_on_partitioning(spark):
    docs = make_documents(spark, [(i, make_text(i, i)) for i in range(60)])
    baseline_df, repartitioned_df = (
        pack(df, str(vocabulary_path())) for df in (docs, docs.repartition(2))
    )
    assert sorted_tuples(baseline_df.collect()) == sorted_tuples(
        repartitioned_df.collect()
    )


def test_empty_table_and_invalid_max_length(spark):
    assert pack(make_documents(spark, []), str(vocabulary_path())).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack(make_documents(spark, []), str(vocabulary_path()), max_length=1000)
