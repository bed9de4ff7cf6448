"""Secrets in texts, told from copied examples by who else has them.

A pattern alone cannot tell a live credential from the sample key that half
the web has pasted from one manual.  So all candidates of the corpus are
gathered, and each value is counted by the distinct repositories and owners
that hold it: a value that few repositories of one owner hold looks live, one
that is copied widely does not.  Only hashes of values are counted, stored and
returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A live credential of one owner is seen in no more repositories than this.
MOST_REPOS = 10


@dataclass(frozen=True)
class Kind:
    """A pattern, the group of it that is the secret, and that group's least length."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


BASE = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    # A run that is too short holds no longer one, so the length can be in the pattern.
    Kind("access", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", r"[0-9a-f]{16,}"),
)
PREFIXED = (
    Kind("github", r"gh[opusr]_[A-Za-z0-9]{36,}"),
    Kind("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Kind("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Kind("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _matches(text: Column, kind: Kind) -> Column:
    """Per match: the characters between it and the last one, its length, and the secret's hash and length."""
    pattern = F.lit(kind.pattern)
    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
                         F.split(text, kind.pattern, -1).alias("gap"))
    found = F.transform(parts, lambda m, i: F.struct(
        F.lit(kind.name).alias("kind"), i.alias("place"), F.length(m["gap"]).alias("gap"),
        F.length(m["whole"]).alias("size"), F.sha2(m["value"], 256).alias("value_sha256"),
        F.length(m["value"]).alias("letters"), F.size(F.array_distinct(F.split(m["value"], ""))).alias("different")))
    return F.when(text.rlike(kind.pattern), F.filter(found, lambda m: m["size"].isNotNull())).otherwise(F.array())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                 owner_col: str = "source", kinds: tuple[Kind, ...] = BASE + PREFIXED,
                 most_repos: int = MOST_REPOS) -> DataFrame:
    """(id, text_key, kind, start, end, value_sha256, repos, owners, live), a row per secret.

    Matches are leftmost and do not overlap within a kind; start and end
    count characters from 0, the end exclusive.  `repos` and `owners` are
    how many distinct ones hold the value anywhere in the corpus, null
    counting as one; `live` means that one owner holds it in `most_repos`
    repositories at most, and that it has at least five different characters,
    unlike a row of x.

    text_key is `row_key(id, text)`: rows equal in id and text give one set
    of secrets between them.  Null and empty texts hold none.
    """
    found = F.concat(*(_matches(F.col(text_col), kind) for kind in kinds))
    rows = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("text_key"), F.col(repo_col).alias("repo"),
        F.col(owner_col).alias("owner"), F.explode(found).alias("m")).select("id", "text_key", "repo", "owner", "m.*").checkpoint()
    place = ["text_key", "kind", "place"]
    upto = Window.partitionBy("text_key", "kind").orderBy("place")
    least = F.element_at(F.create_map(*(F.lit(x) for k in kinds for x in (k.name, k.least))), F.col("kind"))
    spans = (rows.dropDuplicates(place)
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
             .withColumn("start", F.col("end") - F.col("size"))
             .where(F.col("letters") >= least))
    holders = rows.where(F.col("letters") >= least).select(
        "value_sha256", F.struct("repo").alias("repo"), F.struct("owner").alias("owner")).distinct()
    counts = holders.groupBy("value_sha256").agg(F.countDistinct("repo").alias("repos"),
                                                 F.countDistinct("owner").alias("owners"))
    live = (F.col("owners") == 1) & (F.col("repos") <= most_repos) & (F.col("different") >= 5)
    return (spans.join(counts, "value_sha256")
            .select(F.col("id").alias(id_col), "text_key", "kind", "start", "end", "value_sha256", "repos", "owners",
                    live.alias("live")))


def row_key(id_col: str, text_col: str) -> Column:
    """Stands for a document's id and text in joins."""
    return F.xxhash64(id_col, text_col)


def spans_text(spans: Column) -> Column:
    """kind:start:end of (start, order, kind, end) structs, sorted and joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
