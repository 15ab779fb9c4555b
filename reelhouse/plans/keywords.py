"""Keyword and genre analytics over the current title snapshot.

* keyword and genre-pair counts are grouped aggregations;
* ``similar_titles_by_keywords`` is an exact Jaccard similarity join using prefix
  filtering (Bayardo et al., WWW 2007; Wang et al., SIGMOD 2012). Titles with equal keyword
  sets are merged first. Keywords are ordered from rarest to most common, and two sets with
  Jaccard >= t share two keywords among the first ``s - ceil(t*s) + 2`` of each, so sets meet
  by pairs of keywords (tiny sets by single ones), which are far rarer than single keywords.
  Candidate pairs come from the hot-group-splitting pair operator and are verified exactly;
  each is kept only at its first shared keywords, so no de-duplication shuffle is needed;
* ``approx_similar_titles`` uses MinHash signatures computed with JVM hash functions
  and locality-sensitive banding, then verifies candidates exactly;
* ``keyword_title_clusters`` labels connected components of the similarity graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import genre_list
from reelhouse.operators.components import connected_components
from reelhouse.operators.numbering import numbered
from reelhouse.operators.pairs import pairs_within_groups
from reelhouse.plans.titles import LATEST_TITLE_SNAPSHOT_SQL
from reelhouse.session import cut_lineage

SIMILARITY_THRESHOLD = 0.5


def keyword_set(keywords: Column | str) -> Column:
    """Distinct trimmed, lower-cased, non-empty comma-separated phrases."""
    c = F.col(keywords) if isinstance(keywords, str) else keywords
    pieces = F.transform(F.split(c, ","), lambda k: F.lower(F.trim(k)))
    return F.array_distinct(F.filter(pieces, lambda k: k != ""))


def title_keywords(snapshot: DataFrame) -> DataFrame:
    """One row per (title_key, keyword) of titles with a non-empty keyword set."""
    return snapshot.select("title_key", F.explode(keyword_set("keywords")).alias("keyword"))


def keyword_frequency(snapshot: DataFrame) -> DataFrame:
    return title_keywords(snapshot).groupBy("keyword").agg(F.count(F.lit(1)).alias("titles"))


def genre_pair_cooccurrence(snapshot: DataFrame) -> DataFrame:
    """Titles per unordered pair of distinct genres (genre_a < genre_b by code point)."""
    genres = F.sort_array(genre_list("genre"))
    with_genres = snapshot.select(genres.alias("g")).where(F.size("g") >= 2)
    n = F.size("g")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice("g", i + 1, n - i), lambda other: F.struct(F.element_at("g", i).alias("genre_a"), other.alias("genre_b"))
            ),
        )
    )
    return (
        with_genres.select(F.explode(pairs).alias("p"))
        .groupBy("p.genre_a", "p.genre_b")
        .agg(F.count(F.lit(1)).alias("titles"))
    )


def _titles_with_sets(snapshot: DataFrame) -> DataFrame:
    """Per title: its keywords sorted rarest first (ties by text), and ``leader``, the smallest title with the same set."""
    rows = title_keywords(snapshot)
    freq = rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("df"))
    ranked = rows.join(freq, "keyword")
    titles = ranked.groupBy("title_key").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("df", "keyword"))), lambda s: s["keyword"]).alias("tokens")
    )
    return _with_leaders(cut_lineage(titles))


def _with_leaders(titles: DataFrame) -> DataFrame:
    """``titles`` with ``leader``, the smallest title with the same ``tokens``."""
    leaders = titles.groupBy("tokens").agg(F.min("title_key").alias("leader"))
    return cut_lineage(titles.join(leaders, "tokens"))


def _overlap_filter(threshold: float):
    # Jaccard >= t  <=>  shared >= t / (1 + t) * (|A| + |B|); for t = 1/2 this is 3*shared >= |A|+|B|
    num, den = threshold.as_integer_ratio()
    return lambda shared, sa, sb: F.lit(den + num) * shared >= F.lit(num) * (sa + sb)


def _similar_sets(titles: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Pairs ``a``, ``b`` of leaders whose different sets have Jaccard similarity >= ``threshold``."""
    num, den = threshold.as_integer_ratio()
    sets = titles.where(F.col("title_key") == F.col("leader")).select("leader", "tokens", F.size("tokens").alias("size"))
    one_is_enough = (den + num) // num  # up to this sum of sizes; larger sets must share two keywords
    min_overlap = F.floor((F.col("size") * num + (den - 1)) / den)
    prefix = F.slice("tokens", 1, (F.col("size") - min_overlap + 2).cast("int"))
    singles = F.transform("tokens", lambda t, i: F.struct(F.array(t).alias("key"), i.alias("last")))
    doubles = F.transform(
        prefix,
        lambda t, i: F.transform(
            F.slice(prefix, i + 2, F.size(prefix)),
            lambda other, j: F.struct(F.array(t, other).alias("key"), (i + j + 1).alias("last")),
        ),
    )
    few = F.slice(singles, 1, F.when(F.col("size") < one_is_enough, F.col("size")).otherwise(0))
    keyed = sets.select("leader", "tokens", "size", F.inline(F.concat(few, F.flatten(doubles))))
    pairs = pairs_within_groups(keyed, ["key"], "leader", payload=("tokens", "size", "last"), block_size=block_size)
    sa, sb = F.col("a_size"), F.col("b_size")
    lengths_ok = (sa * den >= sb * num) & (sb * den >= sa * num)
    # if these are the first keywords that both share, only those after them can follow
    bound = F.size("key") + F.least(sa - F.col("a_last") - 1, sb - F.col("b_last") - 1)
    ok = _overlap_filter(threshold)
    needed = F.when(sa + sb <= one_is_enough, 1).otherwise(2)
    return (
        pairs.where(lengths_ok & (F.size("key") == needed) & ok(bound, sa, sb))
        .withColumn("common", F.array_intersect("a_tokens", "b_tokens"))
        .where(F.col("key") == F.slice("common", 1, needed))
        .withColumn("shared", F.size("common").cast("bigint"))
        .where(ok(F.col("shared"), sa, sb))
        .select("a", "b", "shared", (F.col("shared") / (sa + sb - F.col("shared"))).alias("jaccard"))
    )


def similar_titles_by_keywords(snapshot: DataFrame, threshold: float = SIMILARITY_THRESHOLD, block_size: int = 2048) -> DataFrame:
    """Exact pairs of titles whose keyword sets have Jaccard similarity >= ``threshold``."""
    titles = _titles_with_sets(snapshot)
    return _pairs_of_titles(titles, _similar_sets(titles, threshold, block_size), block_size)


def _pairs_of_titles(titles: DataFrame, similar: DataFrame, block_size: int) -> DataFrame:
    """All pairs of titles behind ``similar`` pairs of leaders, and those with equal sets."""
    members = titles.select("leader", "title_key")
    across = (
        similar.join(members.select(F.col("leader").alias("a"), F.col("title_key").alias("x")), "a")
        .join(members.select(F.col("leader").alias("b"), F.col("title_key").alias("y")), "b")
        .select("x", "y", "shared", "jaccard")
    )
    sized = titles.select("leader", "title_key", F.size("tokens").cast("bigint").alias("size"))
    within = pairs_within_groups(sized, ["leader"], "title_key", payload=("size",), block_size=block_size).select(
        F.col("a").alias("x"), F.col("b").alias("y"), F.col("a_size").alias("shared"), F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(within).select(
        F.least("x", "y").alias("title_a"), F.greatest("x", "y").alias("title_b"), "shared", "jaccard"
    )


def approx_similar_titles(
    snapshot: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    rows_per_band: int = 5,
    bands: int = 106,
    block_size: int = 2048,
) -> DataFrame:
    """Pairs with Jaccard >= ``threshold`` found by MinHash banding, verified exactly.

    A pair with Jaccard J shares a band with probability 1 - (1 - J^r)^b; with r=5,
    b=106 that is above 0.96 at J=0.5, while pairs that share little rarely meet. Titles with
    equal keyword sets are merged first and always found. Sets carry short hashes of their keywords, so
    most candidates are turned down where they meet. Reported similarities are exact.
    """
    num, den = threshold.as_integer_ratio()
    titles = snapshot.select("title_key", F.sort_array(keyword_set("keywords")).alias("tokens")).where(F.size("tokens") > 0)
    titles = _with_leaders(cut_lineage(titles))
    sets = numbered(titles.where(F.col("title_key") == F.col("leader")).select("leader", "tokens"), "set")

    def least_hash(at: Column) -> Column:
        return F.array_min(F.transform("tokens", lambda token: F.xxhash64(at, token)))

    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda band: F.xxhash64(band, *[least_hash(band * rows_per_band + row) for row in range(rows_per_band)]),
    )
    marks = F.transform("tokens", lambda token: F.hash(token))
    banded = sets.select("set", marks.alias("marks"), F.explode(buckets).alias("bucket"))
    pairs = pairs_within_groups(banded, ["bucket"], "set", payload=("marks",), block_size=block_size)
    ok = _overlap_filter(threshold)
    sa, sb = F.size("a_marks"), F.size("b_marks")
    lengths_ok = (sa * den >= sb * num) & (sb * den >= sa * num)
    alike = ok(F.size(F.array_intersect("a_marks", "b_marks")).cast("bigint"), sa, sb)
    candidates = pairs.where(lengths_ok).where(alike).select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).distinct()

    sides = [sets.select(F.col("set").alias(x), F.col("leader").alias(side), F.col("tokens").alias(f"{side}_tokens")) for x, side in (("x", "a"), ("y", "b"))]
    verified = candidates.join(sides[0], "x").join(sides[1], "y")
    shared = F.size(F.array_intersect("a_tokens", "b_tokens")).cast("bigint")
    sa, sb = F.size("a_tokens"), F.size("b_tokens")
    verified = verified.withColumn("shared", shared).where(ok(F.col("shared"), sa, sb))
    similar = verified.select("a", "b", "shared", (F.col("shared") / (sa + sb - F.col("shared"))).alias("jaccard"))
    return _pairs_of_titles(titles, similar, block_size).drop("shared")


def keyword_title_clusters(
    snapshot: DataFrame, threshold: float = SIMILARITY_THRESHOLD, block_size: int = 2048
) -> DataFrame:
    """Every title_key with its cluster (smallest key of its component) and cluster size.

    Titles with equal keyword sets are linked to one of them, so their pairs are never listed.
    """
    nodes = snapshot.select(F.col("title_key").alias("node")).distinct()
    titles = _titles_with_sets(snapshot)
    edges = titles.select(F.col("title_key").alias("u"), F.col("leader").alias("v")).unionByName(
        _similar_sets(titles, threshold, block_size).select(F.col("a").alias("u"), F.col("b").alias("v"))
    )
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("title_key"), F.col("component").alias("cluster_key"), "cluster_size"
    )


# ----------------------------------------------------------------------------------
# Reference SQL (DuckDB), brute force over all keyword pairs.

_KEYWORDS_SQL = f"""
SELECT DISTINCT title_key, lower(trim(k)) AS keyword
FROM (SELECT title_key, unnest(string_split(keywords, ',')) AS k FROM ({LATEST_TITLE_SNAPSHOT_SQL}))
WHERE lower(trim(k)) <> ''
"""

KEYWORD_FREQUENCY_SQL = f"SELECT keyword, count(*) AS titles FROM ({_KEYWORDS_SQL}) GROUP BY keyword"

GENRE_PAIR_COOCCURRENCE_SQL = f"""
WITH g AS (
  SELECT DISTINCT title_key, regexp_replace(replace(x, chr(39), ''), '^[ "]+|[ "]+$', '', 'g') AS genre
  FROM (SELECT title_key, unnest(string_split(genre, ',')) AS x FROM ({LATEST_TITLE_SNAPSHOT_SQL}))
  WHERE regexp_replace(replace(x, chr(39), ''), '^[ "]+|[ "]+$', '', 'g') <> ''
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g a JOIN g b ON a.title_key = b.title_key AND a.genre < b.genre
GROUP BY 1, 2
"""

SIMILAR_TITLES_BY_KEYWORDS_SQL = f"""
WITH k AS ({_KEYWORDS_SQL}),
s AS (SELECT title_key, count(*) AS n FROM k GROUP BY title_key),
p AS (SELECT a.title_key AS title_a, b.title_key AS title_b, count(*) AS shared
      FROM k a JOIN k b ON a.keyword = b.keyword AND a.title_key < b.title_key GROUP BY 1, 2)
SELECT title_a, title_b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM p JOIN s sa ON sa.title_key = p.title_a JOIN s sb ON sb.title_key = p.title_b
WHERE 2 * shared >= sa.n + sb.n - shared
"""

KEYWORD_TITLE_CLUSTERS_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT title_key AS node FROM ({LATEST_TITLE_SNAPSHOT_SQL})),
pairs AS (SELECT title_a, title_b FROM ({SIMILAR_TITLES_BY_KEYWORDS_SQL})),
e AS (SELECT title_a AS u, title_b AS v FROM pairs UNION SELECT title_b, title_a FROM pairs),
reach(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.v, r.comp FROM reach r JOIN e ON r.node = e.u
),
labels AS (SELECT node, min(comp) AS cluster_key FROM reach GROUP BY node)
SELECT node AS title_key, cluster_key, count(*) OVER (PARTITION BY cluster_key) AS cluster_size FROM labels
"""
