"""Extract the main text of web pages with a recurrent block labeller (Leonhardt, Anand and Khosla, WWW 2020).

A page is a sequence of leaf blocks. Each block is encoded as a feature vector of its tag path and hashed words,
and a bidirectional LSTM uses the context of the whole page to classify it as main content or boilerplate.
"""

import random
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit

from carereach.llm import lstm
from carereach.llm.frames import sample_texts
from carereach.llm.html_blocks import (
    FEATURE_BITS,
    PATH_FEATURES,
    Block,
    extract_leaf_blocks,
)
from carereach.llm.page_layouts import generate_random_page
from carereach.llm.text import SPLIT_ON_NON_ALNUM, map_text_batches, split_words

_WORD_BINS = 128
_N_INPUTS = _WORD_BINS + 2 * len(PATH_FEATURES) + 5
_ARTICLE_MASK = (
    FEATURE_BITS["article"] | FEATURE_BITS["main"] | FEATURE_BITS["role:content"]
)
_WORD_DROPOUT = 0.5
# Backpropagation is truncated to this many blocks. Inference always runs on the whole page.
_TRAINING_BLOCKS = 80


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    max_pages, max_bytes: size limits for the page sample.
    n_layouts: number of synthetic page layouts to fill with text from the sample.
    n_dense, n_state: sizes of the dense layer and of each LSTM's hidden state.
    n_steps, batch_pages, rate: number of training steps, pages per batch, and learning rate.
    """

    max_pages: int = 300
    max_bytes: int = 8 << 20
    n_layouts: int = 4000
    n_dense: int = 48
    n_state: int = 24
    n_steps: int = 1000
    batch_pages: int = 24
    rate: float = 0.02
    seed: int = 0


class _LabelledPage(NamedTuple):
    blocks: Sequence[Block]
    main: Sequence[bool]


def featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return a feature vector per block: hashed words, tag path, length, link density and position in the DOM tree."""
    if not blocks:
        return np.zeros((0, _N_INPUTS), np.float32)
    texts, paths, sections, link_densities, *tree_steps = zip(*blocks)
    words = split_words(pa.array(texts, pa.string()), SPLIT_ON_NON_ALNUM)
    n_words = np.diff(words.bounds)
    bin_idx = words.owners() * _WORD_BINS + (words.hashes() % _WORD_BINS).view(np.int64)
    counts = np.bincount(bin_idx, minlength=len(blocks) * _WORD_BINS).reshape(
        -1, _WORD_BINS
    )
    path_bits = (
        np.column_stack([paths, sections])[:, :, None] >> np.arange(len(PATH_FEATURES))
        & 1
    )
    layout_features = [
        np.log1p(n_words.clip(0, 200)) / 4,
        n_words >= 12,
        link_densities,
        *np.minimum(tree_steps, 4) / 2,
    ]
    feature_groups = [
        counts / np.maximum(n_words, 4)[:, None],
        path_bits.reshape(len(blocks), -1),
        np.column_stack(layout_features),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


@dataclass(frozen=True)
class BlockLabeller:
    """A trained model that classifies blocks as main content or boilerplate."""

    network: lstm.Network

    def extract(self, pages: pa.Array) -> pa.Array:
        """Return the main text of each page in a batch."""
        blocks = [extract_leaf_blocks(html) for html in pages.to_pylist()]
        lengths = np.array([len(page_blocks) for page_blocks in blocks])
        is_main = (
            lstm.predict(self.network, featurize_blocks([*chain(*blocks)]), lengths) > 0
        )
        main_blocks = map(compress, blocks, np.split(is_main, lengths.cumsum()))
        return pa.array(
            [
                "\n".join(block.text for block in page_blocks)
                for page_blocks in main_blocks
            ],
            pa.string(),
        )

    def main_text(self, html: Column) -> Column:
        """Return a column with each full page's main-content blocks in page order, one per line."""
        return map_text_batches(self.extract, "string", html, budget=1 << 20)


def _label_from_main_text(html: str, main_text: str) -> _LabelledPage:
    blocks = extract_leaf_blocks(html)
    lines = set(main_text.split("\n"))
    return _LabelledPage(blocks, [block.text in lines for block in blocks])


def _label_from_markup(blocks: Sequence[Block]) -> _LabelledPage:
    """Derive labels from the page's markup. Return an empty example if it has no article or any block is ambiguous."""
    is_main = [bool(block.section & _ARTICLE_MASK) for block in blocks]
    boilerplate_mask = 0
    for block in blocks:
        boilerplate_mask |= block.section & ~_ARTICLE_MASK
    is_unambiguous = all(
        block.section
        and not (block.path & _ARTICLE_MASK and block.path & boilerplate_mask)
        for block in blocks
    )
    in_article_tag = {
        bool(block.path & FEATURE_BITS["article"])
        for block in compress(blocks, is_main)
    }
    return (
        _LabelledPage(blocks, is_main)
        if is_unambiguous and len(in_article_tag) == 1
        else _LabelledPage([], [])
    )


def _iter_training_batches(
    examples: Sequence[_LabelledPage], batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield random batches indefinitely. Word dropout on some pages keeps the network from depending on words."""
    label_seqs = [
        np.array(labels)
        for example in examples
        for labels in batched(example.main, _TRAINING_BLOCKS)
    ]
    lengths = np.array([len(labels) for labels in label_seqs])
    all_blocks = chain.from_iterable(example.blocks for example in examples)
    feature_seqs = np.split(
        np.vstack([featurize_blocks(chunk) for chunk in batched(all_blocks, 4096)]),
        lengths.cumsum(),
    )
    while True:
        batch_idx = rng.integers(len(label_seqs), size=batch_size)
        inputs = np.vstack([feature_seqs[i] for i in batch_idx])
        inputs[
            (rng.random(batch_size) < _WORD_DROPOUT).repeat(lengths[batch_idx]),
            :_WORD_BINS,
        ] = 0
        yield inputs, lengths[batch_idx], np.concatenate(
            [label_seqs[i] for i in batch_idx]
        )


def train_labeller(
    pages: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    known: Sequence[tuple[str, str]] = (),
) -> BlockLabeller:
    """Train on `pages` with unambiguous markup, synthetic layouts of their text, and `known` (HTML, main text) pairs."""
    parsed_pages = [extract_leaf_blocks(html) for html in pages]
    layout_rng = random.Random(config.seed)
    corpus_words = [
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split(" ")
    ]
    # Add random words to simulate vocabulary that is missing from the sample.
    corpus_words += [
        "".join(layout_rng.choices(string.ascii_lowercase, k=5))
        for _ in range(max(len(corpus_words) // 10, 2000))
    ]
    synthetic_pages = [
        generate_random_page(corpus_words, layout_rng) for _ in range(config.n_layouts)
    ]
    examples = [
        *map(_label_from_markup, parsed_pages),
        *(_label_from_main_text(*page) for page in (*known, *synthetic_pages)),
    ]
    rng = np.random.default_rng(config.seed)
    initial_network = lstm.init_network(_N_INPUTS, config.n_dense, config.n_state, rng)
    batches = _iter_training_batches(examples, config.batch_pages, rng)
    return BlockLabeller(
        lstm.train(initial_network, batches, config.n_steps, config.rate)
    )


def fit_block_labeller(
    pages: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    known: Sequence[tuple[str, str]] = (),
    html_col: str = "html",
) -> BlockLabeller:
    """Run `train_labeller` on a bounded sample of `pages`. Empty input still trains on the synthetic layouts."""
    sample = sample_texts(
        pages, col(html_col), lit(True), config.max_pages, config.max_bytes
    )
    return train_labeller(sample["text"].to_pylist(), config, known)


def with_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_col: str = "html"
) -> DataFrame:
    """Add `text` and its length `n_chars` to every row without a shuffle, replacing existing columns of those names.

    Pages that are null, empty or have no article get an empty string. Malformed HTML is parsed on a best-effort basis.
    Long pages are not truncated. Duplicate rows are kept and get identical text, and empty input gives empty output.
    """
    text = labeller.main_text(col(html_col))
    return pages.withColumns({"text": text, "n_chars": length(text).cast("bigint")})
