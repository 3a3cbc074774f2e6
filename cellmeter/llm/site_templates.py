"""Main-text extraction by site template removal.

A site's template is the content repeated across many of its pages, such as menus, notices, teasers and footers,
regardless of markup. Each page is parsed once into text blocks and hashes of its element subtrees. Spark counts these
hashes by host and removes the recurring subtrees from every page.

Frequency counts cannot detect boilerplate that differs on every page, such as reader comments, or templates on hosts
with very few pages. Blocks that the page's markup identifies as non-content are therefore removed as well.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.llm.corpus import whole_text
from cellmeter.llm.html_outline import Outline
from cellmeter.llm.tasks import map_slices, eager_shuffle_cleanup
from cellmeter.operators.joins import lookup

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_OUTLINE_SCHEMA = """
    blocks array<string>,
    content array<boolean>,
    subtrees array<struct<hash: long, first: int, stop: int, box: boolean>>
"""
_SUBTREE_TYPE = pa.struct(
    {"hash": pa.int64(), "first": pa.int32(), "stop": pa.int32(), "box": pa.bool_()}
)


def extract_main_text(
    pages: DataFrame,
    *,
    min_pages: int = 4,
    min_fraction: float = 0.6,
    min_box_fraction: float = 0.01,
    use_markup: bool = True,
) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``template_blocks``.

    A subtree is part of the template if it appears on at least ``min_pages`` pages and ``min_fraction`` of its host's
    pages. Sites rotate their menus and ads, so small containers outside the article only need ``min_box_fraction``.
    Pages with identical content count once, so duplicate rows and mirrors do not cause an article to be removed.
    Host matching ignores case and port; a page whose ``url`` is null or has no host has no template.

    The text contains the remaining blocks in page order, one per line, with character references decoded and
    whitespace collapsed. It is empty for a null page. If ``use_markup`` is false, only the template is removed.
    """
    workspace = Workspace.fresh(pages.sparkSession, "templates")
    host = F.nullif(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")
    parsed_df = pages.select(
        "page_id",
        "url",
        host,
        map_slices(_parse_outlines, _OUTLINE_SCHEMA, whole_text("html")).alias(
            "outline"
        ),
    )
    outlines_df = workspace.save(
        parsed_df.select("page_id", "url", "host", "outline.*").withColumn(
            "version", F.xxhash64(F.filter("blocks", lambda _, i: F.col("content")[i]))
        )
    )
    with eager_shuffle_cleanup(pages.sparkSession):
        threshold = F.when(F.col("box"), min_box_fraction).otherwise(min_fraction)
        templates_df = workspace.save(
            _detect_templates(outlines_df, min_pages, threshold)
        )
    template_subtrees = F.filter(
        "subtrees",
        lambda subtree: F.array_contains(
            "template", F.xxhash64(subtree["hash"], subtree["box"])
        ),
    )
    template_indices = F.array_distinct(
        F.flatten(
            F.transform(
                template_subtrees,
                lambda subtree: F.sequence(subtree["first"], subtree["stop"] - 1),
            )
        )
    )
    candidate_indices = F.transform(
        "content", lambda is_content, i: F.when(is_content | F.lit(not use_markup), i)
    )
    main_blocks = F.transform(
        F.array_except(F.array_compact(candidate_indices), "deleted"),
        lambda i: F.col("blocks")[i],
    )
    return (
        lookup(outlines_df, templates_df, ["host"], "left")
        .withColumn("deleted", template_indices)
        .select(
            "page_id",
            "url",
            F.array_join(main_blocks, "\n").alias("text"),
            F.size("deleted").alias("template_blocks"),
        )
    )


def _detect_templates(
    outlines_df: DataFrame, min_pages: int, min_fraction: Column
) -> DataFrame:
    """Return the ``template`` subtree hashes for each ``host``.

    The number of hashes per host is bounded by its mean subtrees per page divided by ``min_fraction``. All counts use
    map-side partial aggregation, so the input can be arbitrarily skewed by host.
    """
    valid_df = outlines_df.dropna(subset="host").where(F.size("subtrees") > 0)
    page_counts_df = valid_df.groupBy("host").agg(
        F.count_distinct("version").alias("host_pages")
    )
    recurring_df = (
        valid_df.select("host", "version", F.inline("subtrees"))
        .groupBy("host", "hash", "box")
        .agg(F.count_distinct("version").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    frequent_df = lookup(recurring_df, page_counts_df, ["host"]).where(
        F.col("pages") >= min_fraction * F.col("host_pages")
    )
    return frequent_df.groupBy("host").agg(
        F.collect_list(F.xxhash64("hash", "box")).alias("template")
    )


def _parse_outlines(pages: pa.Array) -> pa.StructArray:
    parsed_pages = map(Outline, pages.to_pylist())
    outlines = [
        (page.blocks, page.marked_as_content(), page.subtrees_with_boxes())
        for page in parsed_pages
    ]
    fields = {
        "blocks": pa.list_(pa.string()),
        "content": pa.list_(pa.bool_()),
        "subtrees": pa.list_(_SUBTREE_TYPE),
    }
    return pa.array(outlines, pa.struct(fields))
