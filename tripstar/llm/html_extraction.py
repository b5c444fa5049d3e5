"""Extract the main text of web pages with a conditional random field over their leaf blocks.

A labelled page is a row with ``html`` and ``main_text``, which holds one line per main content block.
"""

from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm import crf
from tripstar.llm.html_blocks import Page
from tripstar.llm.jobs import ship_package, sanitize_utf8

MAX_CHAINS = 2000
CHAIN_BLOCKS = 128

_CHAIN_SCHEMA = pa.schema(
    {
        "draw": pa.float64(),
        "items": pa.list_(pa.string()),
        "labels": pa.list_(pa.bool_()),
    }
)
_SAMPLE_KEY_RANGE = 1 << 52


def _apply_page_udf(
    extract_text: Callable[[Page], str | None], html_col: str
) -> Column:
    @F.arrow_udf("string")
    def page_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(Page(html.as_py())) for html in pages], pa.string()
        )

    return page_text(sanitize_utf8(html_col))


def label_by_markup(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``main_text`` inferred from class names and tags like ``<article>``, or null if none can be inferred.

    These weak labels need no manual annotation. Add hand-labelled pages for the layouts that they miss.
    """

    def get_marked_text(page: Page) -> str | None:
        return (
            "\n".join(
                block.text for block in compress(page.blocks, page.marked_as_main())
            )
            or None
        )

    ship_package(pages.sparkSession)
    return pages.withColumn("main_text", _apply_page_udf(get_marked_text, html_col))


def block_labels(page: Page, main_text: str) -> list[bool]:
    """Return whether each block is part of ``main_text``. Duplicate blocks are resolved by sequence alignment."""
    target_lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [False] * len(page.blocks)
    matcher = SequenceMatcher(None, [block.text for block in page.blocks], target_lines)
    for start, _, count in matcher.get_matching_blocks():
        labels[start : start + count] = [True] * count
    return labels


def _build_training_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = []
        for row in batch.drop_null().to_pylist():
            page = Page(row["html"])
            items, labels = [
                " ".join(sorted(names)) for names in page.features()
            ], block_labels(page, row["main_text"])
            spans = (
                slice(start, start + CHAIN_BLOCKS)
                for start in range(0, len(items), CHAIN_BLOCKS)
            )
            chains += (
                {"draw": row["draw"], "items": items[span], "labels": labels[span]}
                for span in spans
            )
        yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)


def train_extractor(
    labelled: DataFrame, max_chains: int = MAX_CHAINS
) -> crf.ChainModel:
    """Fit a model to labelled pages, skipping rows with a null ``html`` or ``main_text``. Raise if no rows remain.

    Pages are split into chains of at most ``CHAIN_BLOCKS`` blocks, and the model is fitted on a sample of at most
    ``max_chains`` chains. Sampling uses a hash of the HTML, so it is independent of partitioning and row order.
    """
    ship_package(labelled.sparkSession)
    key = F.pmod(F.xxhash64("html"), F.lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE
    sampled_pages = labelled.filter(key * labelled.count() < max_chains).select(
        "html", "main_text", key.alias("draw")
    )
    chains = sampled_pages.mapInArrow(
        _build_training_chains,
        "draw double, items array<string>, labels array<boolean>",
    )
    sample = (
        chains.distinct().orderBy("draw", "items", "labels").limit(max_chains).collect()
    )
    return crf.fit(
        [
            ([names.split() for names in chain["items"]], chain["labels"])
            for chain in sample
        ]
    )


def extract_main_text(
    pages: DataFrame, model: crf.ChainModel, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all the blocks that the model classifies as main content, joined by single spaces.

    The text is empty for null or empty HTML and for pages with no main content. Malformed, truncated or arbitrarily
    nested markup is parsed as far as possible, and invalid UTF-8 bytes are read as U+FFFD. Rows are processed
    independently without a shuffle, so duplicates are kept and empty input produces no rows.
    """

    def predict_main_text(page: Page) -> str:
        return " ".join(
            block.text for block in compress(page.blocks, model.decode(page.features()))
        )

    ship_package(pages.sparkSession)
    return pages.withColumn("text", _apply_page_udf(predict_main_text, html_col))
