"""Extract the main text of web pages by diffing each page against nearby URLs on the same host.

Pages with similar paths share a template. Each page's lines are aligned with its neighbours' by
longest common subsequence (LCS), and shared lines are removed as boilerplate. Diffing misses ads
and menus that vary between pages, so those identified by the markup are stripped first.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelscore.llm.alignment import longest_common_subsequence
from reelscore.llm.batches import Columns, add_text_columns, arrow_schema, map_batches
from reelscore.llm.html_lines import extract_main_lines
from reelscore.llm.tables import add_row_numbers, settle, text_or_empty
from reelscore.operators.lookup import lookup
from reelscore.sources.scratch import release, scratch_scope

URL_PARTS_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
PAGES_PER_CHUNK = 64
# Lines that make up at least this fraction of a page's text are always treated as main content.
MAIN_CONTENT_SHARE = 0.8
# Minimum votes to remove a line in <article> or <main>, since one neighbour may just be quoting it.
MIN_VOTERS = 2
SHARED_LINES_SCHEMA = "host string, digest binary, is_shared array<boolean>"


def extract_main_text(pages: DataFrame, n_neighbours: int = 8) -> DataFrame:
    """Extract each page's main text, returning `page_id, url, text, n_shared_lines` per input row.

    A line is removed if a majority of the page's nearest `n_neighbours` share it. Inside
    `<article>` or `<main>`, where passages may be quoted, it must be shared by all neighbours, and
    by at least two. Identical pages on a host are deduplicated before voting. A neighbour is a
    near-duplicate if the common lines make up most of either page. Near-duplicates never vote,
    regardless of their titles or number. As a result, a template is retained when it is much larger
    than the content, but diffing never removes the bulk of a page's text.

    Null or empty `html` yields empty text. A page with no host, or the only page on its host, has
    no neighbours and is cleaned using markup only. Duplicate rows get the same text, and pages are
    never truncated. Other columns are ignored; empty input returns an empty DataFrame.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.select(
        "page_id", "url", "html", F.lower(host).alias("host"), path.alias("path")
    )
    schema = "digest binary, hashes array<long>, sizes array<int>, is_marked boolean"
    outlines_df = add_text_columns(
        pages.select("host", "path", "html"), _extract_outlines, schema, text="html"
    )
    outlines_df = settle(outlines_df.drop("html"))
    with scratch_scope(pages.sparkSession) as keep:
        shared_lines_df = keep(settle(_find_shared_lines(outlines_df, n_neighbours)))

    # Re-parsing the HTML is cheaper than materialising the full text between steps.
    schema = "digest binary, lines array<string>"
    parsed_df = add_text_columns(pages, _extract_content, schema, text="html").drop(
        "html", "path"
    )
    joined_df = lookup(
        parsed_df, shared_lines_df, ["host", "digest"], profile=outlines_df
    )
    release(outlines_df)
    content_lines = F.zip_with(
        "lines",
        F.coalesce("is_shared", F.array()),
        lambda line, is_shared: F.when(~is_shared.eqNullSafe(True), line),
    )
    n_shared = F.zeroifnull(F.array_size(F.array_remove("is_shared", False)))
    return joined_df.select(
        "page_id",
        "url",
        F.array_join(content_lines, "\n").alias("text"),
        n_shared.alias("n_shared_lines"),
    )


def _parse_page(html: str) -> tuple[bytes, list[str], bool]:
    lines, is_marked = extract_main_lines(html)
    return xxh3_128_digest("\n".join(lines).encode(), seed=is_marked), lines, is_marked


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _extract_outlines(htmls: pa.Array) -> Columns:
    digests, page_lines, is_marked = zip(*map(_parse_page, htmls.to_pylist()))
    hashes, sizes = (
        [list(map(func, lines)) for lines in page_lines] for func in (_hash_text, len)
    )
    return digests, hashes, sizes, is_marked


def _extract_content(htmls: pa.Array) -> Columns:
    digests, page_lines, _ = zip(*map(_parse_page, htmls.to_pylist()))
    return digests, page_lines


def _find_shared_lines(outlines_df: DataFrame, n_neighbours: int) -> DataFrame:
    """Return per-line `is_shared` flags for each distinct (host, digest) with lines to remove."""
    page = F.struct("path", "digest", "hashes", "sizes", "is_marked")
    distinct_df = (
        outlines_df.filter("host != ''")
        .groupBy("host", "digest")
        .agg(F.min(page).alias("page"))
    )
    numbered_df, _ = add_row_numbers(
        distinct_df, ["host", "page.path", "digest"], "number"
    )

    # Split hosts into small chunks to avoid skew, replicating boundary pages into adjacent chunks.
    row_number = F.col("number")
    chunk_size = max(PAGES_PER_CHUNK, n_neighbours)
    first_chunk, own_chunk, last_chunk = (
        F.floor((row_number + sign * n_neighbours) / chunk_size) for sign in (-1, 0, 1)
    )
    replicated_df = numbered_df.withColumn(
        "stretch", F.explode(F.sequence(first_chunk, last_chunk))
    )
    window = Window.partitionBy("host", "stretch").orderBy(row_number)
    neighbours = F.collect_list(
        F.struct(row_number, "page.path", "page.hashes", "page.sizes")
    )
    neighbours_df = replicated_df.withColumn(
        "nearby", neighbours.over(window.rowsBetween(-n_neighbours, n_neighbours))
    )
    neighbours_df = neighbours_df.filter(F.col("stretch") == own_chunk).select(
        "host", "number", "page.*", "nearby"
    )
    output_schema = arrow_schema(SHARED_LINES_SCHEMA)

    def diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Convert one page at a time to Python objects, since its neighbours may all be huge.
            pages = batch.drop_columns("nearby").to_struct_array()
            page_flags = (
                _flag_shared_lines(page.as_py(), neighbours.values, n_neighbours)
                for page, neighbours in zip(pages, batch["nearby"])
            )
            columns = [
                batch["host"],
                batch["digest"],
                [flags or None for flags in page_flags],
            ]
            yield pa.record_batch(columns, schema=output_schema).drop_null()

    return map_batches(neighbours_df, diff_pages, SHARED_LINES_SCHEMA)


def _flag_shared_lines(
    page: dict, neighbours: pa.StructArray, n_neighbours: int
) -> list[bool]:
    """Flag lines shared by enough of the nearest neighbours; return [] if there are none to remove."""
    row_numbers, paths, hashes, sizes = neighbours.flatten()
    directories = page["path"].split("/")[:-1]
    distances = [
        (
            -len(commonprefix([directories, path.split("/")[:-1]])),
            abs(row_number - page["number"]),
            i,
        )
        for i, (row_number, path) in enumerate(
            zip(row_numbers.to_pylist(), paths.to_pylist())
        )
    ]
    votes, voter_distances = Counter(), []
    for path_distance, _, neighbour_idx in sorted(distances)[1:]:
        # Templates can vary by directory, so unmarked pages only use the closest directory level.
        is_further = voter_distances and path_distance > voter_distances[0]
        if len(voter_distances) == n_neighbours or (
            is_further and not page["is_marked"]
        ):
            break
        lcs_indices = longest_common_subsequence(
            page["hashes"], hashes[neighbour_idx].values.to_numpy().tolist()
        )
        lcs_sizes = [page["sizes"][i] for i in lcs_indices]
        if lcs_sizes and (
            _is_main_content(lcs_sizes, page["sizes"])
            or _is_main_content(lcs_sizes, sizes[neighbour_idx].as_py())
        ):
            continue
        voter_distances.append(path_distance)
        votes.update(lcs_indices)

    min_votes = (
        max(len(voter_distances), MIN_VOTERS)
        if page["is_marked"]
        else len(voter_distances) // 2 + 1
    )
    shared_sizes = [
        page["sizes"][i] for i, n_votes in votes.items() if n_votes >= min_votes
    ]
    if not shared_sizes or _is_main_content(shared_sizes, page["sizes"]):
        return []
    return [votes[i] >= min_votes for i in range(len(page["sizes"]))]


def _is_main_content(subset_sizes: Sequence[int], page_sizes: Sequence[int]) -> bool:
    """Return whether a subset of lines accounts for at least `MAIN_CONTENT_SHARE` of a page.

    Squared line lengths are also checked, so that paragraphs outweigh a template of short lines.
    """
    return any(
        sum(size**power for size in subset_sizes)
        >= MAIN_CONTENT_SHARE * sum(size**power for size in page_sizes)
        for power in (1, 2)
    )
