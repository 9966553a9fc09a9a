"""Secret scanning that uses ownership counts to distinguish live credentials from copied examples.

Patterns alone cannot distinguish a real key from a tutorial key, but an example appears under many unrelated owners
while a real key appears under one. Candidates are hashed, and the distinct owners and repositories of each hash are
counted across all documents. Only hashes and positions are shuffled or stored, never the plaintext candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motelake.llm import spans
from motelake.llm.corpus import left_join_results, text_hash, text_or_empty
from motelake.llm.spans import Detector, let
from motelake.operators.joins import sized_lookup
from motelake.session import written

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
# Token prefixes of well-known services.
SERVICE_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza"
# Keywords and character sequences that indicate a placeholder value.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxxx|00000000|12345678"
)


def _extract_assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGNMENT_PATTERN, 2)


def _looks_random(value: Column) -> Column:
    """Check whether digits, uppercase and lowercase letters alternate much more often than in a name or path."""
    run_count = F.regexp_count(value, F.lit("[0-9]+|[A-Z]+|[a-z]+"))
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Z]")
        & value.rlike("[a-z]")
        & (run_count >= 0.45 * F.length(value))
    )


# Always reported, regardless of position or owner count.
HIGH_CONFIDENCE_DETECTORS = (
    Detector(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda match: F.length(_extract_assigned_value(match)) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", clue="AKIA"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Reported only when the verdict is "live" or "shared".
HEURISTIC_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]+-----",
        clue="KEY--",
    ),
    Detector("web_token", r"\beyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", clue="eyJ"),
    Detector("service_token", rf"(?=[gxsrA])\b(?:{SERVICE_PREFIXES})[\w-]{{16,}}"),
    Detector("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]{6,}+(?=@)", clue="://"),
    Detector("opaque", "[A-Za-z0-9+/_-]{24,}={0,2}", _looks_random),
)


def scan(
    docs: DataFrame, owner: str, repository: str, min_example_owners: int = 3
) -> DataFrame:
    """Scan for secrets and add or replace the ``secrets`` and ``masked_text`` columns.

    ``owner`` and ``repository`` name the columns that identify each document's owner and repository. Each secret has a
    ``kind``, ``start`` and ``end``, counts of the ``owners`` and ``repositories`` with its value, and a ``verdict``:

    - ``example``: has at least ``min_example_owners`` owners.
    - ``placeholder``: has fewer owners, but has too few distinct characters or matches ``PLACEHOLDER_PATTERN``.
    - ``shared``: looks live and has a few owners, for example after a fork or a leak.
    - ``live``: looks live and has a single owner, in any number of repositories.

    ``masked_text`` replaces every secret except examples with ``[SECRET]``. Secrets are sorted by start, then by
    detector. Null texts have no secrets and stay null, and texts are never truncated. Null owners count as one owner,
    and an owner's null repositories count as one repository. Duplicate rows are preserved but do not affect the
    counts. Empty input produces empty output.
    """
    candidates_df = written(
        docs.select(
            text_hash().alias("key"),
            F.struct(F.col(owner).alias("name")).alias("owner"),
            F.struct(F.col(repository).alias("name")).alias("repository"),
            F.inline(
                let(
                    spans.find_spans(
                        text_or_empty(), HIGH_CONFIDENCE_DETECTORS + HEURISTIC_DETECTORS
                    ),
                    _hash_candidates,
                )
            ),
        )
    )
    # Aggregate in two stages to avoid skew: a very common value is first partitioned by owner.
    ownership_df = (
        candidates_df.groupBy("digest", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("digest")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    verdict = (
        F.when(F.col("owners") >= min_example_owners, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("owners") > 1, "shared")
        .otherwise("live")
    )
    secret = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "owners",
        "repositories",
        verdict.alias("verdict"),
    )
    secrets_df = (
        candidates_df.drop("owner", "repository")
        .distinct()
        .join(sized_lookup(ownership_df), "digest")
        .filter(
            (F.col("rank") < len(HIGH_CONFIDENCE_DETECTORS))
            | verdict.isin("shared", "live")
        )
        .groupBy("key")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(secret)), lambda x: x.dropFields("rank")
            ).alias("secrets")
        )
    )
    joined_df = left_join_results(docs, text_hash(), secrets_df).withColumn(
        "secrets", F.coalesce("secrets", F.array())
    )
    secrets_to_mask = F.filter("secrets", lambda x: x.verdict != "example")
    return joined_df.withColumn(
        "masked_text",
        spans.replace(F.col("text"), secrets_to_mask, lambda _: F.lit("[SECRET]")),
    )


def _hash_candidates(matches: Column) -> Column:
    """Replace each match's value with its hash, dropping heuristic matches nested inside another match."""

    def hash_match(match: Column) -> Column:
        value = F.when(
            match.kind == "assign", _extract_assigned_value(match.value)
        ).otherwise(match.value)
        has_diverse_chars = F.size(F.array_distinct(F.split(value, ""))) >= F.least(
            F.length(value) / 2, F.lit(8)
        )
        return F.struct(
            *(match[name].alias(name) for name in ("start", "rank", "end", "kind")),
            F.unhex(F.sha2(value, 256)).alias("digest"),
            (has_diverse_chars & ~value.rlike(PLACEHOLDER_PATTERN)).alias("looks_live"),
        )

    return F.transform(
        spans.drop_nested_spans(
            matches, lambda match: match.rank < len(HIGH_CONFIDENCE_DETECTORS)
        ),
        hash_match,
    )
