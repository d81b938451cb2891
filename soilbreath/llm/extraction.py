"""Extract the main text of web pages by sequence labelling (based on Leonhardt et al., 2020).

Each page is parsed into a sequence of leaf blocks. A block's features are the tags and names on
its DOM path, its hashed words and its position in the tree. A bidirectional LSTM over the full
sequence classifies each block as main content or boilerplate.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html import escape
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.llm.arrays import SubstringHasher, Words, iter_values, iter_chunks
from soilbreath.llm.frames import stable_sample, utf8
from soilbreath.llm.html_blocks import Block, leaf_blocks, path_tokens
from soilbreath.llm.page_layouts import MAIN_MARK, generate_synthetic_pages
from soilbreath.llm.recurrent import BiLstm
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

N_SOURCE_PAGES = 100
N_TRAINING_PAGES = 3000
N_EPOCHS = 8
_MAX_SOURCE_PAGE_BYTES = 200_000
_MAX_PATH_TOKENS = 512
_WORD_BITS = 5
_N_NUMERIC_FEATURES = 11
_PLACEHOLDER_WORDS = (
    "lorem ipsum dolor sit amet, consectetur adipiscing elit.".split() * 50
)


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier and its vocabulary, which maps each path token to a bitmask."""

    token_bits: dict[str, int]
    network: BiLstm

    @classmethod
    def fit(
        cls, marked_pages: Sequence[str], n_epochs: int = N_EPOCHS
    ) -> "BlockLabeller":
        """Train on pages whose main content blocks are labelled with `MAIN_MARK`."""
        counts = Counter(
            token for page in marked_pages for token in sorted(path_tokens(page))
        )
        tokens = [token for token, _ in counts.most_common(_MAX_PATH_TOKENS)]
        token_bits = {token: 1 << bit for bit, token in enumerate(tokens)}
        hasher, examples = SubstringHasher(), []
        for marked in filter(
            None, (leaf_blocks(page, token_bits) for page in marked_pages)
        ):
            blocks = [
                block._replace(text=block.text.replace(MAIN_MARK, ""))
                for block in marked
            ]
            labels = np.array([MAIN_MARK in block.text for block in marked])
            examples.append(
                (
                    _build_block_features([blocks], len(tokens), hasher).astype(
                        np.float16
                    ),
                    labels,
                )
            )
        network = BiLstm.untrained(
            2 * len(tokens) + 2**_WORD_BITS + _N_NUMERIC_FEATURES
        )
        network.fit(examples, n_epochs)
        return cls(token_bits, network)

    def main_texts(self, pages: Iterable[bytes]) -> Iterator[str]:
        """Yield each page's main content blocks, joined by single spaces."""
        hasher = SubstringHasher()
        for chunk in iter_chunks(pages):
            parsed = [
                leaf_blocks(page.decode(errors="replace"), self.token_bits)
                for page in chunk
            ]
            features = _build_block_features(parsed, len(self.token_bits), hasher)
            lengths = np.array([len(blocks) for blocks in parsed])
            is_main = iter((self.network.logits(features, lengths) > 0).tolist())
            for blocks in parsed:
                yield " ".join([block.text for block in blocks if next(is_main)])


def train_block_labeller(
    pages: DataFrame,
    n_source_pages: int = N_SOURCE_PAGES,
    n_layouts: int = N_TRAINING_PAGES,
) -> BlockLabeller:
    """Train without annotations, on `n_layouts` synthetic pages filled with words from the crawl.

    Words are sampled from at most `n_source_pages` values of `html`, each up to 200 kB. If there
    are too few, e.g. because the table is empty, they are padded with placeholder words.
    """
    small_pages = pages.select("html").filter(
        F.octet_length("html") <= _MAX_SOURCE_PAGE_BYTES
    )
    words = [
        word
        for page in stable_sample(small_pages, n_source_pages, "html").collect()
        for block in leaf_blocks(page.html, {})
        for word in escape(block.text.replace(MAIN_MARK, "")).split()
    ]
    return BlockLabeller.fit(
        generate_synthetic_pages(words + _PLACEHOLDER_WORDS[len(words) :], n_layouts)
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add `text`: the main content blocks of the full `html`, space-separated in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Scripts, styles and hidden elements are excluded. Null or empty pages, and pages without main
    content, produce an empty string. Duplicate rows get the same text. No shuffle is required.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array(
            labeller.main_texts(iter_values(html)), pa.string(), size=len(html)
        )

    return pages.withColumn("text", main_text(utf8("html")))


def _build_block_features(
    pages: list[list[Block]], n_tokens: int, hasher: SubstringHasher
) -> np.ndarray:
    """Build one feature row per block: DOM path, hashed bag of words and numeric features."""
    blocks = [block for page in pages for block in page]
    row_bytes = n_tokens // 4 + 1
    packed = b"".join(
        (b.path << n_tokens | b.near).to_bytes(row_bytes, "little") for b in blocks
    )
    rows = np.frombuffer(packed, np.uint8).reshape(-1, row_bytes)
    paths = np.unpackbits(rows, axis=1, count=2 * n_tokens, bitorder="little")

    words = Words.of([block.text.encode().lower() for block in blocks])
    buckets = hasher(words.data, words.starts, words.ends) >> np.uint64(64 - _WORD_BITS)
    flat_indices = words.owners << _WORD_BITS | buckets.astype(np.int64)
    bags = np.bincount(flat_indices, minlength=len(blocks) << _WORD_BITS).reshape(
        -1, 2**_WORD_BITS
    )
    bags = bags / (bags.sum(axis=1, keepdims=True) + 4)

    numeric = np.reshape(
        [row for page in pages for row in _numeric_features(page)],
        (-1, _N_NUMERIC_FEATURES),
    )
    return np.concatenate([paths, bags, numeric], axis=1, dtype=np.float32)


def _numeric_features(page: list[Block]) -> Iterator[tuple[float, ...]]:
    chars_by_container = Counter()
    chars_by_parent = Counter()
    for block in page:
        non_link_chars = len(block.text) * (1 - block.link_share)
        chars_by_container[block.container] += non_link_chars
        chars_by_parent[block.parent] += non_link_chars
    total_chars = chars_by_container.total() + 1
    for prev_block, block, next_block in zip([None, *page], page, [*page[1:], None]):
        yield (
            min(log(len(block.text) + 1), 7) / 3 - 1,
            block.link_share,
            chars_by_container[block.container] / total_chars,
            chars_by_parent[block.parent] / total_chars,
            min(block.closed, 5) / 2,
            min(block.opened, 5) / 2,
            prev_block is not None and prev_block.container == block.container,
            prev_block is not None and prev_block.parent == block.parent,
            next_block is not None and next_block.container == block.container,
            next_block is not None and next_block.parent == block.parent,
            next_block is None,
        )
