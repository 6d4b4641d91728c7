"""The main text of web pages, by a style tree of each site.

Pages of a host share a layout. Merging their elements by path and style shows
for every branch how much its presentation and its content vary from page to
page: menus and notices look and read the same everywhere, so their entropy is
low, while articles differ. Branches of low importance are cut from each page.
Equal pages of a host count once, so that mirrored articles don't pass for menus.

Two things no statistic can tell are taken from the markup: what is unique on
every page yet no article (adverts, say) goes by its element or name, and where
a page marks its article, nothing outside counts and its running text stays,
however many pages carry the same article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parity.llm.html_pages import INLINE, TEXT_BLOCKS, Page, code, read_page
from parity.llm.words import unused
from parity.plans.tables import read_table, work_dir

#: Elements that never hold main text.
NOISE_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
#: Words in a class, id or role that mark a branch beside the main text.
NOISE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
                        "disqus footer login menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
                        "sponsor sponsored subscribe widget".split())
#: The same for branches outside an article, whose own header holds its title.
HEADER_NAMES = frozenset("header masthead".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Branches seen on fewer pages of a host than this are never cut by their entropy.
LEAST_PAGES = 8
#: Branches whose presentation and content both vary less than this (of 1) are cut.
LEAST_IMPORTANCE = 0.2
#: Cut branches (8 bytes each) and hosts (under 300) that are sent to every task; more are joined by shuffling.
MAX_SENT_PATHS, MAX_SENT_HOSTS = 4_000_000, 100_000
#: The same for pages that a host has more than once, of which only a hash and a count are sent.
MAX_SENT_COPIES = 500_000


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty for null or broken ones, which form one site."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _branches(page: Page) -> Iterator[tuple[int, int, int]]:
    """Path, presentation and content of every container: its children's styles, and its text with theirs."""
    styles: list[dict[str, None]] = [{} for _ in page.elements]
    content: list[list[object]] = [[] for _ in page.elements]
    for owner, _, text in page.texts:
        content[owner].append(text)
    for i in range(len(page.elements) - 1, 0, -1):
        element, held = page.elements[i], code(*content[i])
        content[element.parent].append(held)
        styles[element.parent][f"{element.tag}.{element.names}"] = None
        if element.tag not in INLINE and element.tag not in TEXT_BLOCKS:
            yield element.path, code(*styles[i]), held


def _weighed(pages: DataFrame) -> DataFrame:
    """``host``, ``html`` and ``weight`` of every page; the weights of equal pages of a host add up to 1."""
    spark, folder = pages.sparkSession, work_dir(pages.sparkSession, "page-copies")
    pages = pages.select(host_of(F.col("url")).alias("host"), "html")
    page = F.xxhash64("host", "html")
    pages.groupBy(page.alias("page")).agg(F.count("*").alias("copies")).where(F.col("copies") > 1).write.parquet(folder)
    copies = spark.read.parquet(folder)
    copies = F.broadcast(copies) if copies.count() <= MAX_SENT_COPIES else copies
    return pages.join(copies, page == F.col("page"), "left").select("host", "html", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))


def style_tree(pages: DataFrame) -> DataFrame:
    """For every ``host`` and ``path``: its distinct ``pages``, and the entropy of ``presentation`` and ``content`` from 0 to 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host.as_py(), *branch, weight.as_py()) for host, html, weight in zip(*batch.columns, strict=True)
                    for branch in _branches(read_page(html.as_py() or ""))]
            yield pa.RecordBatch.from_pylist([dict(zip(("host", "path", "presentation", "content", "weight"), r, strict=True)) for r in rows],
                                             schema=pa.schema([("host", pa.string())] + [(c, pa.int64()) for c in ("path", "presentation", "content")] + [("weight", pa.float64())]))

    seen = (_weighed(pages).mapInArrow(run, "host string, path bigint, presentation bigint, content bigint, weight double")
            .select("host", "path", "weight", F.explode(F.array(F.struct(F.lit(0).alias("kind"), F.col("presentation").alias("form")),
                                                      F.struct(F.lit(1).alias("kind"), F.col("content").alias("form")))).alias("f"))
            .groupBy("host", "path", "f.kind", "f.form").agg(F.round(F.sum("weight")).alias("count")))
    total, n = F.sum("count"), F.col("count")
    entropy = (F.log(total) - F.sum(n * F.log(n)) / total) / F.greatest(F.log(total), F.lit(1e-9))
    kinds = seen.groupBy("host", "path", "kind").agg(total.alias("pages"), entropy.alias("entropy"))
    return kinds.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max(F.when(F.col("kind") == 0, F.col("entropy"))).alias("presentation"),
                                             F.max(F.when(F.col("kind") == 1, F.col("entropy"))).alias("content"))


def _words(names: str) -> set[str]:
    return set(re.split(r"[^a-z]+", names)) if names else set()


def page_text(page: Page, cut: frozenset[int] | set[int]) -> str:
    """The main text of a page: its marked article, or else what is left without the branches whose paths are in ``cut``."""
    inside, dropped = [False] * len(page.elements), [False] * len(page.elements)
    for i, element in enumerate(page.elements[1:], 1):
        inside[i] = inside[element.parent] or element.tag in ARTICLE_TAGS
        names = _words(element.names)
        own = element.tag in ARTICLE_TAGS or element.tag in ("html", "body")
        dropped[i] = (dropped[element.parent] or element.tag in NOISE_TAGS or not own and (
            bool(names & NOISE_NAMES) or not inside[i] and (element.tag == "header" or bool(names & HEADER_NAMES))))
    marked = any(a and not b for a, b in zip(inside, dropped, strict=True))
    if not marked:
        for i, element in enumerate(page.elements[1:], 1):
            dropped[i] = dropped[i] or dropped[element.parent] or (
                element.tag not in TEXT_BLOCKS and element.tag not in INLINE and element.tag not in ("html", "body") and element.path in cut)
    blocks: dict[int, list[str]] = {}
    for owner, block, text in page.texts:
        if not dropped[owner] and (inside[owner] or not marked):
            blocks.setdefault(block, []).append(text)
    return " ".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_main_text(pages: DataFrame, into: str = "text") -> DataFrame:
    """All columns but ``html``, with the main text of every page.

    ``pages`` has the columns ``url`` and ``html``. Character references are
    decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order. Null and empty pages, and pages without
    main text, give an empty text. Repeated rows stay repeated. An input
    column named like ``into`` is replaced.
    """
    spark, folder = pages.sparkSession, work_dir(pages.sparkSession, "style-tree")
    weak = style_tree(pages).where((F.col("pages") >= LEAST_PAGES) & (F.greatest("presentation", "content") < LEAST_IMPORTANCE))
    weak.groupBy("host").agg(F.collect_list("path").alias("cut paths")).write.parquet(folder)
    site, paths = unused("cut host", pages.columns), unused("cut paths", pages.columns)
    cut = spark.read.parquet(folder).toDF(site, paths)
    hosts, branches = cut.agg(F.count("*"), F.coalesce(F.sum(F.size(paths)), F.lit(0))).first()
    cut = F.broadcast(cut) if hosts <= MAX_SENT_HOSTS and branches <= MAX_SENT_PATHS else cut
    keep = [c for c in pages.columns if c not in ("html", into)]
    joined = pages.join(cut, host_of(pages["url"]) == F.col(site), "left").select(*[pages[c] for c in keep], paths, pages["html"])
    schema = pages.select(*[pages[c] for c in keep], F.lit("").alias(into)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(read_page(html.as_py() or ""), frozenset(paths.as_py() or ()))
                     for paths, html in zip(*batch.columns[-2:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], names=[*keep, into])

    return joined.mapInArrow(run, schema)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
