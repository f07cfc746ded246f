"""Who follows a repository: rings of accounts, the way from star to contribution, people over time."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.operators.components import components
from repopulse.session import materialized

_DAY = 86_400_000_000


def first_stars(staged: DataFrame) -> DataFrame:
    """(repo_name, actor_login, at): each account's first star of a repository, in microseconds."""
    stars = staged.where("event_type = 'WatchEvent'").groupBy("repo_name", "actor_login")
    return stars.agg(F.unix_micros(F.min("created_at")).alias("at"))


def _numbered(mine: pa.Table, theirs: pa.Table, column: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The names in ``column`` by code point, and the place of each row's name among them."""
    names = pa.chunked_array([*mine[column].chunks, *theirs[column].chunks], mine[column].type).unique()
    names = names.take(pc.array_sort_indices(names))
    places = (pc.index_in(side[column], value_set=names).to_numpy().astype(np.int64) for side in (mine, theirs))
    return names, *places


def _join_rings(ring: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``ring``, which holds the first account of each account's ring, after joining those of every ``a`` and its ``b``."""
    while (ring[a] != ring[b]).any():
        np.minimum.at(ring, np.maximum(ring[a], ring[b]), np.minimum(ring[a], ring[b]))
        while (ring[ring] != ring).any():
            ring = ring[ring]
    return ring


def _partners(mine: pa.Table, theirs: pa.Table, together: int, at_once: int) -> pa.Table:
    """Accounts of ``mine`` with partners in ``theirs``: how many, the first account linked with them, and the repositories they share."""
    names, who, other = _numbered(mine, theirs, "actor_login")
    repo_names, repo, their_repo = _numbered(mine, theirs, "repo_name")
    order = np.argsort(who, kind="stable")
    who, repo, at = who[order], repo[order], mine["at"].to_numpy()[order]
    # Their stars by repository and time: those within a day of one of mine follow each other.
    times, moment = np.unique(theirs["at"].to_numpy(), return_inverse=True)
    width = len(times) + 1
    order = np.argsort(their_repo * width + moment)
    key, other = (their_repo * width + moment)[order], other[order]
    first = np.searchsorted(key, repo * width + np.searchsorted(times, at - _DAY))
    near = np.searchsorted(key, repo * width + np.searchsorted(times, at + _DAY, "right")) - first

    partners, ring, joint = np.zeros(len(names), np.int64), np.arange(len(names)), np.zeros(len(who), bool)
    # Whole accounts at a time, as many as meet about at_once stars.
    starts = np.flatnonzero(np.diff(who, prepend=-1))
    turn = np.cumsum(near)[np.append(starts[1:], len(who))[: len(starts)] - 1] // at_once
    cuts = [*starts[np.flatnonzero(np.diff(turn, prepend=-1))], len(who)]
    for a, b in pairwise(cuts):
        star = np.repeat(np.arange(a, b), near[a:b])
        met = other[np.arange(len(star)) + np.repeat(first[a:b] + near[a:b] - np.cumsum(near[a:b]), near[a:b])]
        star, met = star[who[star] != met], met[who[star] != met]
        pair = who[star] * len(names) + met
        pairs, shared = np.unique(pair, return_counts=True)
        pairs = pairs[shared >= together]
        joint[star[np.isin(pair, pairs)]] = True
        one, two = np.divmod(pairs, len(names))
        np.add.at(partners, one, 1)
        ring = _join_rings(ring, one, two)

    found = np.flatnonzero(partners)
    ends = np.cumsum(np.bincount(who[joint], minlength=len(names))[found])
    repos = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), repo_names.take(pa.array(repo[joint])))
    return pa.table({"actor_login": names.take(pa.array(found)), "partners": partners[found], "linked": names.take(pa.array(ring[found])), "repos": repos})


def star_rings(staged: DataFrame, together: int = 3, block_stars: int = 2_000_000, at_once: int = 1_000_000) -> DataFrame:
    """Groups of accounts that star the same repositories at nearly the same time.

    Two accounts are partners if at least ``together`` repositories got their
    first stars from them within 24 hours of each other. A ring joins partners
    of partners; it is named after its first account. ``partners`` and
    ``repos`` count an account's own partners, and the repositories it starred
    together with one of them.

    Accounts are dealt into blocks, and each block is compared with every
    block in a task of its own. Pairs of accounts never leave their task, only
    counts and one link for each account do, so what is shuffled grows with
    the stars and not with the pairs. There are eight blocks, or more so that
    one has about ``block_stars`` stars at most. A task holds about ``at_once``
    pairs of stars at a time. Neither number changes the result.
    """
    per_account = Window.partitionBy("actor_login")
    stars = first_stars(staged).dropna().withColumn("stars", F.count(F.lit(1)).over(per_account))
    stars = materialized(stars.where(F.col("stars") >= together).drop("stars"))
    blocks = max(8, math.ceil(stars.count() / block_stars))
    block = F.pmod(F.xxhash64("actor_login"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    mine = stars.select("*", block.alias("block"), every.alias("other")).groupBy("block", "other")
    theirs = stars.select("*", every.alias("block"), block.alias("other")).groupBy("block", "other")
    found = materialized(
        mine.cogroup(theirs).applyInArrow(
            lambda a, b: _partners(a, b, together, at_once), "actor_login string, partners long, linked string, repos array<string>"
        )
    )
    counts = found.groupBy("actor_login").agg(F.sum("partners").alias("partners"))
    shared = found.select("actor_login", F.explode("repos").alias("repo")).distinct()
    repos = shared.groupBy("actor_login").agg(F.count(F.lit(1)).alias("repos"))
    roots = components(found.select("actor_login", "linked")).withColumnRenamed("node", "actor_login")
    members = materialized(
        counts.join(repos, "actor_login")
        .join(roots, "actor_login", "left")
        .select(F.coalesce("root", "actor_login").alias("ring"), "actor_login", "partners", "repos")
    )
    sizes = members.groupBy("ring").agg(F.count(F.lit(1)).alias("accounts"))
    return members.join(sizes, "ring").select("ring", "actor_login", "accounts", "partners", "repos")


def contribution_paths(staged: DataFrame) -> DataFrame:
    """Per starred repository, how many stargazers forked it later, and how many of these then worked on a pull request.

    Each step counts only events later than the one before: the first star, the
    first fork after it, any pull request event after that.
    """
    who = ["repo_name", "actor_login"]

    def events(kind: str) -> DataFrame:
        return staged.where(F.col("event_type") == kind).select(*who, "created_at")

    starred = events("WatchEvent").groupBy(*who).agg(F.min("created_at").alias("starred"))
    forked = events("ForkEvent").join(starred, who).where("created_at > starred").groupBy(*who).agg(F.min("created_at").alias("forked"))
    forked = materialized(forked)
    contributed = events("PullRequestEvent").join(forked, who).where("created_at > forked").select(*who).distinct()
    first, second, third = (df.select("repo_name", F.lit(i).alias("step")) for i, df in enumerate((starred, forked, contributed)))
    reached = first.unionByName(second).unionByName(third)
    names = ("starred", "forked", "contributed")
    return reached.groupBy("repo_name").agg(*(F.count_if(F.col("step") == i).alias(name) for i, name in enumerate(names)))


def daily_people(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(event_date, repo_name, people): a sketch of the accounts active in a repository on a day.

    Sketches of several days merge into one of all their accounts. A sketch
    has at most ``2 ** lg_config_k`` bytes, and far fewer for few accounts. An
    empty login counts too, hence the prefix.
    """
    login = F.concat(F.lit("@"), "actor_login")
    return staged.groupBy("event_date", "repo_name").agg(F.hll_sketch_agg(login, lg_config_k).alias("people"))


def people_in_range(daily: DataFrame, ranges: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimated number of people active in the ``days`` days up to each row of :func:`daily_people`.

    A person counts once however many of the days they were active on. The
    estimates have a standard error of about 0.8%; small numbers are exact.
    """

    def people(days: int):
        window = Window.partitionBy("repo_name").orderBy(F.unix_date("event_date")).rangeBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("people").over(window)).alias(f"in_{days}")

    counted = daily.select("event_date", "repo_name", *map(people, ranges))
    each = F.array(*(F.struct(F.lit(days).alias("days"), F.col(f"in_{days}").alias("people")) for days in ranges))
    return counted.select("event_date", "repo_name", F.inline(each))
