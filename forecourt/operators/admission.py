"""First-come, first-served admission: admit each request unless it conflicts with an earlier admitted one.

Request columns:
    scope    requests in different scopes never conflict
    id, at   a unique id and a timestamp in microseconds; requests are processed by time, then id
    claims   the string tokens that the request holds once admitted
    probes   a list of (token, since); the request is rejected if an admitted request claimed the
             token at or after `since` and before this request

Most requests share no token with any other and are filtered out up front. For the rest, the outcome
depends on earlier decisions, so a scope that fits in one task is processed sequentially. Larger
scopes are first split into independent connected components of requests linked by shared tokens.

Components that are still too large are processed iteratively. Each pass admits all requests with no earlier
pending conflict and rejects those they block, which resolves a hot token in one pass. That leaves dependency
chains, of which a bounded number of the earliest requests are then processed sequentially.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from forecourt.operators.components import connected_components
from forecourt.operators.dedupe import first_per_key
from forecourt.operators.joins import semi_join, anti_join, lookup_join
from forecourt.operators.ordered import (
    descending_key,
    running_last_non_null,
    with_row_numbers,
    aggregate_preceding_rows,
)
from forecourt.session import rows_per_task
from forecourt.storage.scratch import materialize


def find_rejections(requests: DataFrame) -> DataFrame:
    """Return one (id, token, blocked_by) row per rejected request.

    `token` comes from the first conflicting probe, and `blocked_by` is the earliest request that probe conflicts with.
    """
    requests = materialize(_filter_sharing_tokens(materialize(requests)))
    if _find_large_scopes(requests).isEmpty():
        return _reject_sequentially(requests)
    requests = materialize(assign_independent_scopes(requests))
    large_scopes = materialize(_find_large_scopes(requests))
    rejected = _reject_sequentially(anti_join(requests, large_scopes, ["scope"]))
    if large_scopes.isEmpty():
        return rejected
    return rejected.union(
        _reject_iteratively(materialize(semi_join(requests, large_scopes, ["scope"])))
    )


def assign_independent_scopes(requests: DataFrame) -> DataFrame:
    """Split scopes into connected components linked by shared tokens, dropping requests that share none."""
    token_hashes = _explode_token_hashes(requests)
    min_ids = token_hashes.groupBy("token").agg(F.min("id").alias("b"))
    edges = lookup_join(
        token_hashes.withColumnRenamed("id", "a"), min_ids, ["token"], "inner"
    )
    scopes = connected_components(edges).selectExpr(
        "scope", "node AS id", "struct(scope, component) AS connected"
    )
    return (
        requests.join(scopes, ["scope", "id"])
        .withColumn("scope", col("connected"))
        .drop("connected")
    )


def _find_large_scopes(requests: DataFrame) -> DataFrame:
    return (
        requests.groupBy("scope")
        .count()
        .where(col("count") > rows_per_task(requests.sparkSession))
    )


def _explode_token_hashes(requests: DataFrame) -> DataFrame:
    """Return one row per request and token hash. A hash collision only groups a few extra requests together."""
    tokens = requests.selectExpr(
        "scope", "id", "explode(array_union(claims, probes.token)) AS token"
    )
    return tokens.withColumn("token", xxhash64("scope", "token"))


def _filter_sharing_tokens(requests: DataFrame) -> DataFrame:
    """Return the requests that share a token with another request."""
    token_hashes = _explode_token_hashes(requests).drop("scope")
    shared_tokens = token_hashes.groupBy("token").count().where("count > 1")
    return semi_join(
        requests, semi_join(token_hashes, shared_tokens, ["token"]), ["id"]
    )


def _reject_iteratively(requests: DataFrame) -> DataFrame:
    limit = rows_per_task(requests.sparkSession)
    admitted, pending = [], requests
    while True:
        conflicting_ids = materialize(
            _find_conflicts(pending, pending).select("id").distinct()
        )
        conflict_free = pending.join(conflicting_ids, "id", "left_anti")
        pending = materialize(
            _filter_unblocked(
                pending.join(conflicting_ids, "id", "left_semi"), conflict_free
            )
        )
        queue = with_row_numbers(pending, ["scope"], ["at", "id"])
        head, tail = (
            queue.where(f"row_no {op} {limit}").select(*pending.columns)
            for op in ("<=", ">")
        )
        admitted_head = materialize(
            head.join(_reject_sequentially(head), "id", "left_anti")
        )
        admitted += [conflict_free, admitted_head]
        if tail.isEmpty():
            break
        pending = materialize(_filter_unblocked(tail, admitted_head))

    conflicts = _find_conflicts(requests, reduce(DataFrame.unionByName, admitted))
    return first_per_key(conflicts, ["id"], ["probe_no"]).select(
        "id", "token", "blocked_by"
    )


def _find_conflicts(requests: DataFrame, holders: DataFrame) -> DataFrame:
    """Return each conflicting probe with the earliest token holder that blocks it.

    Claims and probes are unioned into one timeline per token and scanned in reverse. Each probe is
    compared only with the claim nearest to its `since`, which avoids a pairwise join.
    """
    claims = holders.selectExpr(
        "scope",
        "id",
        "at AS moment",
        "struct(at, id) AS holder",
        "explode(claims) AS token",
    )
    probes = requests.selectExpr(
        "scope", "id", "at", "posexplode(probes) AS (probe_no, probe)"
    ).selectExpr(
        "scope", "id", "at", "probe_no", "probe.token", "probe.since AS moment"
    )
    reverse_order = [
        descending_key("moment"),
        col("holder").isNull(),
        descending_key("id"),
    ]
    timeline = claims.unionByName(probes, allowMissingColumns=True)
    return (
        aggregate_preceding_rows(
            timeline,
            ["scope", "token"],
            reverse_order,
            nearest=running_last_non_null("holder"),
        )
        .where("holder IS NULL AND nearest < struct(at, id)")
        .selectExpr("id", "probe_no", "token", "nearest.id AS blocked_by")
    )


def _filter_unblocked(requests: DataFrame, holders: DataFrame) -> DataFrame:
    return anti_join(requests, _find_conflicts(requests, holders), ["id"])


def _reject_sequentially(requests: DataFrame) -> DataFrame:
    def find_partition_rejections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"id": pa.int64(), "token": pa.string(), "blocked_by": pa.int64()}
        )
        scope, claims_by_token = None, {}
        for batch in batches:
            rejected = []
            for request in batch.to_pylist():
                if request["scope"] != scope:
                    scope, claims_by_token = request["scope"], {}
                for token, since in (probe.values() for probe in request["probes"]):
                    claims = claims_by_token.get(token, [])
                    if (earliest := bisect_left(claims, (since,))) < len(claims):
                        rejected.append(
                            {
                                "id": request["id"],
                                "token": token,
                                "blocked_by": claims[earliest][1],
                            }
                        )
                        break
                else:
                    for token in request["claims"]:
                        claims_by_token.setdefault(token, []).append(
                            (request["at"], request["id"])
                        )
            yield pa.RecordBatch.from_pylist(rejected, schema)

    sorted_requests = requests.repartition("scope").sortWithinPartitions(
        "scope", "at", "id"
    )
    return sorted_requests.mapInArrow(
        find_partition_rejections, "id bigint, token string, blocked_by bigint"
    )
