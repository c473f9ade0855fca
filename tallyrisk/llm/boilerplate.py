"""Remove boilerplate lines that repeat across many pages of a site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.expressions import WHITE_SPACE, let, sorted_contains, text_or_empty
from tallyrisk.llm.frames import with_column_evaluated_once, with_lookup
from tallyrisk.operators.rows import make_unique_column_name
from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import materialize_to_parquet


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host for use as a page's site key. Returns null if there is no host."""
    host = F.regexp_extract(
        url, r"\A\s*[A-Za-z][\w+.-]*://(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def find_boilerplate_lines(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    site_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Find lines that appear on more than ``max_ratio`` of a site's pages.

    Returns ``site``, ``line_hash``, ``pages`` and ``ratio``. A line must also appear on at least ``min_pages``
    pages, so that small sites do not lose all their content. Each line is counted once per page.

    Lines are split on ``\\n``, trimmed and compared by 64-bit hash. Blank lines are never boilerplate. Every row
    counts as a page, including empty and duplicate rows. Rows with a null site are ignored.
    """
    site_pages = pages.select(
        F.col(site_col).alias("site"), text_or_empty(text_col).alias("text")
    ).filter("site IS NOT NULL")
    hashes = F.array_compact(
        F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    )
    lines = site_pages.select("site", F.explode(hashes).alias("line_hash"))
    line_counts = lines.groupBy("site", "line_hash").agg(F.count("*").alias("pages"))
    frequent_lines = materialize_to_parquet(
        line_counts.filter(F.col("pages") >= min_pages)
    )
    site_totals = site_pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    ratios = join_lookup(frequent_lines, site_totals, "site").withColumn(
        "ratio", F.col("pages") / F.col("site_pages")
    )
    return ratios.filter(F.col("ratio") > max_ratio).drop("site_pages")


def remove_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    site_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Remove each site's boilerplate (see ``find_boilerplate_lines``) from its pages, keeping every row.

    Adds ``n_lines`` (before removal) and ``n_lines_removed``, overwriting input columns with those names. The
    remaining lines keep their order and content. Null text stays null, pages with a null site are unchanged,
    and pages containing only boilerplate become empty.

    Pages are never grouped by site. Each is joined to its site's array of hashes, whose length is less than the
    site's mean lines per page divided by ``max_ratio``, regardless of the site's page count.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1.")
    boilerplate = find_boilerplate_lines(
        pages, max_ratio, min_pages, site_col, text_col
    )
    site_hashes = boilerplate.groupBy("site").agg(
        F.sort_array(F.collect_list("line_hash"))
    )
    hashes_col = make_unique_column_name("banned", pages)
    retained_col = make_unique_column_name("kept", pages)

    def should_keep(line: Column) -> Column:
        is_boilerplate = let(
            _line_hash(line),
            lambda line_hash: sorted_contains(F.col(hashes_col), line_hash),
        )
        return F.col(hashes_col).isNull() | ~is_boilerplate.eqNullSafe(True)

    lines = F.split(F.nullif(F.col(text_col), F.lit("")), "\n")
    n_lines, n_retained = (
        F.zeroifnull(F.array_size(array)).cast("long")
        for array in (lines, F.col(retained_col))
    )
    filtered = with_column_evaluated_once(
        with_lookup(pages, hashes_col, F.col(site_col), site_hashes),
        retained_col,
        F.filter(lines, should_keep),
    )
    output_columns = {
        text_col: F.coalesce(F.array_join(retained_col, "\n"), text_col),
        "n_lines": n_lines,
        "n_lines_removed": n_lines - n_retained,
    }
    return filtered.withColumns(output_columns).drop(hashes_col, retained_col)


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(WHITE_SPACE))
    return let(content, lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)))
