"""Pseudonymize personal data (PII) with realistic surrogates, so the text still reads naturally.

Entities map one-to-one to surrogates across the whole corpus. Only built-in Spark functions are
used.
"""

import hmac
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.llm.columns import let, row_digest, text_or_empty, row_struct
from driftload.llm.entities import (
    GIVEN_NAMES,
    classify_mention,
    mention_pattern,
    extract_names,
)
from driftload.llm.surrogate_forms import (
    generate_surrogate,
    interleave,
    match_mention_format,
    normalize_mention,
)
from driftload.operators.skew import salted_join
from driftload.scratch import materialize

type NameLists = Mapping[Hashable, Sequence[str]]

ENTITY_KEY_COLUMNS = ["kind", "value"]


def replace_personal_data(
    docs: DataFrame,
    key: str,
    count_as: str | None = None,
    given_names: NameLists = GIVEN_NAMES,
) -> DataFrame:
    """Replace the personal data in each row's `text` with surrogates.

    Detects email and IP addresses; phone, card, bank account and social security numbers; and
    personal names in Latin, Cyrillic and Greek script. Surrogates preserve the original's kind,
    script, gender, separators and case. They are determined by `key` and, when collisions occur, by
    the corpus. The key appears in the query plan, so treat Spark's logs as equally sensitive.

    Text that is null, empty or free of personal data is unchanged. Duplicate rows are preserved,
    and empty input gives empty output. Other columns are unchanged regardless of name, except for
    `count_as`, if given, which is set to the number of mentions replaced.
    """
    if not key:
        raise ValueError("surrogates need a key")
    scanned = materialize(_detect_mentions(docs, given_names))
    pii_docs = scanned.where(F.col("digest").isNotNull())
    segments = F.split(text_or_empty("row.text"), mention_pattern(F.col("names")))
    rewritten = pii_docs.join(
        _build_replacements(pii_docs, key, given_names), "digest"
    ).select(
        F.col("row")
        .withField("text", interleave(segments, F.col("replacements")))
        .alias("row"),
        F.size("replacements").cast("long").alias("count"),
    )
    unchanged = scanned.where(F.col("digest").isNull()).select(
        "row", F.lit(0).alias("count")
    )
    row = F.col("row").withField(count_as, F.col("count")) if count_as else F.col("row")
    return rewritten.unionByName(unchanged).select(row.alias("row")).select("row.*")


def assign_surrogates(
    entities: DataFrame, key: str, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique `surrogate` to each (`kind`, `value`) pair.

    `entities` should be deduplicated and materialized. Given names are permuted within their lists.
    Other entities get a generated surrogate, with a retry if it matches a real value in the corpus,
    is already assigned, or is also generated for a smaller value.
    """
    names = _permute_given_names(key, given_names)
    pairs = F.explode(
        F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    )
    name_surrogates = (
        entities.sparkSession.range(1)
        .select(F.lit("name"), pairs)
        .toDF(*ENTITY_KEY_COLUMNS, "surrogate")
    )
    surrogate = generate_surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)
    # Reserved surrogates have a null value, so they sort first and block colliding candidates.
    is_first = (
        F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value"))
        == 1
    )
    reserved = entities.select("kind", F.col("value").alias("surrogate"))
    assigned = [name_surrogates]
    pending = entities.join(name_surrogates, ENTITY_KEY_COLUMNS, "left_anti")
    for attempt in count():
        reserved = reserved.unionByName(assigned[-1].drop("value"))
        candidates = pending.withColumn("attempt", F.lit(attempt)).withColumn(
            "surrogate", surrogate
        )
        resolved = materialize(
            candidates.select(*ENTITY_KEY_COLUMNS, "surrogate")
            .unionByName(reserved, allowMissingColumns=True)
            .withColumn("won", is_first)
            .where(F.col("value").isNotNull())
        )
        assigned.append(resolved.where("won").drop("won"))
        pending = resolved.where("NOT won").select(*ENTITY_KEY_COLUMNS)
        if pending.isEmpty():
            break
    return reduce(lambda left, right: left.unionByName(right), assigned)


def _detect_mentions(docs: DataFrame, given_names: NameLists) -> DataFrame:
    """Extract each row's names and mentions. The `digest` join key is null without mentions."""
    text = text_or_empty("row.text")
    detections = let(
        extract_names(text, chain.from_iterable(given_names.values())),
        lambda names: F.struct(
            names.alias("names"),
            F.regexp_extract_all(text, mention_pattern(names), 0).alias("mentions"),
        ),
    )
    return (
        docs.select(row_struct(docs).alias("row"))
        .select("row", F.inline(F.array(detections)))
        .withColumn("digest", F.when(F.size("mentions") > 0, row_digest(F.col("row"))))
    )


def _build_replacements(
    pii_docs: DataFrame, key: str, given_names: NameLists
) -> DataFrame:
    """Build the `replacements` array for each digest, in mention order."""
    mentions = (
        pii_docs.select("digest", F.posexplode("mentions").alias("place", "mention"))
        .distinct()
        .withColumn("kind", classify_mention(F.col("mention")))
        .withColumn("value", normalize_mention(F.col("kind"), F.col("mention")))
    )
    mentions = materialize(mentions)
    entities = materialize(mentions.select(ENTITY_KEY_COLUMNS).distinct())
    surrogates = assign_surrogates(entities, key, given_names)
    formatted = match_mention_format(
        F.col("kind"), F.col("mention"), F.col("surrogate")
    ).alias("spelt")
    replacements = F.sort_array(F.collect_list(F.struct("place", formatted)))["spelt"]
    joined = salted_join(mentions, surrogates, ENTITY_KEY_COLUMNS, "inner")
    return materialize(joined.groupBy("digest").agg(replacements.alias("replacements")))


def _permute_given_names(key: str, given_names: NameLists) -> dict[str, str]:
    """Sort each list by HMAC under `key` and map each name to the next, wrapping around."""
    name_mapping: dict[str, str] = {}
    for names in given_names.values():
        unseen = {name.lower() for name in names} - name_mapping.keys()
        if len(unseen) < 2:
            raise ValueError(
                "every list of given names needs at least two names of its own"
            )
        shuffled = sorted(
            unseen, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        name_mapping |= zip(shuffled, [*shuffled[1:], shuffled[0]], strict=True)
    return name_mapping
