"""The main text of web pages, by minimum-cut labelling of their blocks.

A linear classifier gives each block its log-odds of being content, which become its capacity to the
source or the sink. Blocks that follow each other, or share a container, are tied by edges that cost
more to cut the closer they are in the DOM. The maximum flow then finds the cheapest labelling, so a
one-word paragraph inside the article stays while a wordy notice outside it goes.

Pages are handled where they are read; nothing is shuffled. Null html is empty, and a page without
content gives an empty text. Every row gets its own result, also repeated rows and rows without an
id. Other columns are not read, and an empty table gives an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import get_type_hints

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shopsignal.llm.corpus import sanitize_text
from shopsignal.llm.html_blocks import Block, extract_blocks
from shopsignal.llm.min_cut import min_cut_source_side
from shopsignal.llm.runtime import make_arrow_udf, apply_text_udf

ARROW_TYPES = {str: pa.string(), float: pa.float64(), bool: pa.bool_(), int: pa.int32()}
BLOCKS_TYPE = pa.list_(
    pa.struct({name: ARROW_TYPES[kind] for name, kind in get_type_hints(Block).items()})
)

# Phrases of legal notices and calls to action. They count only in short blocks.
NOTICE_PATTERN = r"(?i)©|all rights reserved|\bcookies\b|privacy policy|newsletter|advertisement|sponsored"
MAX_NOTICE_LENGTH = 300

# Capacities are whole numbers, so many per unit of log-odds.
CAPACITY_UNITS = 20


@dataclass(frozen=True)
class BlockWeights:
    """What each feature adds to a block's log-odds of being content, and what a cut edge costs."""

    bias: float = -4.0
    log_length: float = 0.9
    link_share: float = -7.0
    prose: float = 1.0
    title: float = 1.5
    notice: float = -3.0
    furniture: float = -30.0
    article: float = 4.0
    outside_article: float = -4.0
    densest: float = 2.5
    outside_densest: float = -1.0
    adjacency: float = 2.0
    same_container: float = 1.0

    def log_odds(self, block: Column, page_has_article: Column) -> Column:
        length = F.length(block.text)
        flags = [
            (block.is_prose, self.prose),
            (block.is_title, self.title),
            (
                (length <= MAX_NOTICE_LENGTH) & block.text.rlike(NOTICE_PATTERN),
                self.notice,
            ),
            (block.in_furniture, self.furniture),
            (block.in_article, self.article),
            (
                page_has_article & ~block.in_article & ~block.is_title,
                self.outside_article,
            ),
            (block.in_densest, self.densest),
            (~block.in_densest & ~block.in_article, self.outside_densest),
        ]
        graded = (
            self.bias
            + self.log_length * F.log1p(length)
            + self.link_share * block.link_share
        )
        return sum((flag.cast("int") * weight for flag, weight in flags), graded)

    def edges(
        self, containers: list[int], hops: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        last_in: dict[int, int] = {}
        for block, (container, distance) in enumerate(zip(containers, hops)):
            if block:
                yield block - 1, block, round(
                    CAPACITY_UNITS * self.adjacency / (1 + distance)
                )
            if container in last_in:
                yield last_in[container], block, round(
                    CAPACITY_UNITS * self.same_container
                )
            last_in[container] = block


def label_blocks(pages: DataFrame, weights: BlockWeights = BlockWeights()) -> DataFrame:
    """Per row: ``page_id``, ``url``, its ``blocks`` and, for each of them, ``is_content``."""

    def parse(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_blocks(page) for page in html.to_pylist()], BLOCKS_TYPE
        )

    def cut(gains: pa.Array, containers: pa.Array, hops: pa.Array) -> pa.Array:
        graphs = zip(
            gains.to_pylist(),
            map(weights.edges, containers.to_pylist(), hops.to_pylist()),
        )
        return pa.array(
            [min_cut_source_side(*graph) for graph in graphs], pa.list_(pa.bool_())
        )

    def gain(block: Column) -> Column:
        return F.rint(
            CAPACITY_UNITS * weights.log_odds(block, F.col("has_article"))
        ).cast("int")

    blocks = apply_text_udf(
        parse, sanitize_text("html"), from_arrow_type(BLOCKS_TYPE).simpleString()
    )
    has_article = F.exists(
        "blocks", lambda block: block.in_article & ~block.in_furniture
    )
    labels = make_arrow_udf(cut, "array<boolean>")(
        "gains", "blocks.container", "blocks.hops"
    )
    return (
        pages.select("page_id", "url", blocks.alias("blocks"))
        # As a generated column it is worked out once per page, not inlined for every block.
        .withColumn("has_article", F.explode(F.array(has_article)))
        .withColumn("gains", F.transform("blocks", gain))
        .select("page_id", "url", "blocks", labels.alias("is_content"))
    )


def extract_main_text(
    pages: DataFrame, weights: BlockWeights = BlockWeights()
) -> DataFrame:
    """Per row: ``page_id``, ``url`` and ``text``, the content blocks in order, one per line."""
    content = F.filter("blocks", lambda _, place: F.col("is_content")[place])
    text = F.array_join(content["text"], "\n")
    return label_blocks(pages, weights).select("page_id", "url", text.alias("text"))
