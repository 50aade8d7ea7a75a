"""Whether the rows of one extract find their partners in another, for every link that the marts rely on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchaselens.constants import ITEM_KEY
from purchaselens.session import materialize


@dataclass(frozen=True)
class Link:
    """Child rows that should meet a parent row on equal key values; ``optional`` where having none is normal."""

    child: str
    parent: str
    child_key: Sequence[str]
    parent_key: Sequence[str]
    optional: bool = False

    @property
    def name(self) -> str:
        return f"{self.child}-{self.parent}"


DOCUMENT_KEY = ["GJAHR", "BELNR", "BUKRS"]
MART_LINKS = [
    Link("activity", "ekpo", ITEM_KEY, ITEM_KEY),
    Link("activity", "eban", ITEM_KEY, ITEM_KEY, optional=True),
    Link("rseg", "activity", ITEM_KEY, ITEM_KEY),
    Link("bseg", "bkpf", DOCUMENT_KEY, DOCUMENT_KEY),
    Link("bkpf", "rseg", ["RSEG_GJAHR", "RSEG_BELNR"], ["GJAHR", "BELNR"]),
]


def key_counts(link: Link, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """(k0, k1, ..., children, parents) per key value of either side.

    Both sides are reduced to counts before they are shuffled, so a key that holds
    a large share of the rows is one small row per task.
    """
    def side(name: str, key: Sequence[str], child: int) -> DataFrame:
        return extracts[name].select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(key)], F.lit(child).alias("child"))

    both = side(link.child, link.child_key, 1).unionByName(side(link.parent, link.parent_key, 0))
    return both.groupBy(*[f"k{i}" for i in range(len(link.child_key))]).agg(
        F.sum("child").alias("children"), F.sum(1 - F.col("child")).alias("parents"))


def check_links(extracts: Mapping[str, DataFrame], path: str, links: Sequence[Link] = MART_LINKS) -> DataFrame:
    """Count the child rows of each link that lead nowhere, and write them below ``path``.

    Per link: child rows, those with a null in their key (they match nothing),
    those whose complete key no parent has, and the most parents of one child row.
    The unmatched rows are written whole to ``path/<link>``, except for optional links.
    """
    reports = []
    for link in links:
        counts = materialize(key_counts(link, extracts))
        keys = [f"k{i}" for i in range(len(link.child_key))]
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        missing = complete & (F.col("parents") == 0) & (F.col("children") > 0)

        def total(condition):
            return F.coalesce(F.sum(F.when(condition, F.col("children"))), F.lit(0)).cast("bigint")

        reports.append(counts.agg(
            F.lit(link.name).alias("link"), total(F.lit(True)).alias("rows"), total(~complete).alias("null_keys"),
            total(missing).alias("unmatched"),
            F.coalesce(F.max(F.when(complete & (F.col("children") > 0), F.col("parents"))), F.lit(0)).cast("bigint").alias("max_matches")))
        if not link.optional:
            rows, lost = extracts[link.child], counts.where(missing).select(*keys)
            same = [rows[c] == lost[k] for c, k in zip(link.child_key, keys)]
            rows.join(lost, same, "left_semi").write.parquet(f"{path}/{link.name}")
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report


def _link_sql(link: Link) -> str:
    on = " AND ".join(f"p.{b} = c.{a}" for a, b in zip(link.child_key, link.parent_key))
    null = " OR ".join(f"{a} IS NULL" for a in link.child_key)
    return (f"SELECT '{link.name}' AS link, count(*) AS rows, count(*) FILTER (WHERE {null}) AS null_keys, "
            f"count(*) FILTER (WHERE NOT ({null}) AND n = 0) AS unmatched, coalesce(max(n), 0) AS max_matches "
            f"FROM (SELECT {', '.join('c.' + a for a in link.child_key)}, (SELECT count(*) FROM {link.parent} p WHERE {on}) AS n FROM {link.child} c)")


# SQL statement of the report over the extracts as tables (DuckDB dialect), used to check the plan above.
LINK_CHECK_SQL = "\nUNION ALL\n".join(_link_sql(link) for link in MART_LINKS)
