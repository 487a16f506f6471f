"""Pseudonymise PII with keyed surrogates, using only native Spark expressions.

A surrogate preserves the kind, script and format of the original value, and the gender of a name.
All mentions of an entity map to the same surrogate, across documents and formats. Distinct entities
never share a surrogate, and no surrogate is a real entity in the corpus, except for given names,
which are permuted.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.entities import (
    mention_identity,
    mention_kind,
    mention_pattern,
    extract_mentions,
)
from farelake.llm.surrogates import (
    format_like_mention,
    propose_surrogate,
    surrogate_given_name,
)
from farelake.llm.tables import DocumentLookup, pack_row, materialise, unpack_row

_ENTITY_KEY_COLUMNS = ["kind", "identity"]
_MAX_ATTEMPTS = 64


def replace_entities(
    documents: DataFrame, key: str, text_column: str = "text"
) -> DataFrame:
    """Replace the PII in each text and add `n_entities`, the number of mentions replaced.

    Detects email, IP and MAC addresses; phone, card, bank account and social security numbers;
    credentials; and person names. If a text contains a full or titled name, each word of that name
    is replaced throughout the text. Texts without mentions, including null and empty texts, are
    unchanged. All rows are preserved, identical texts produce identical output, and an existing
    `n_entities` column is overwritten. Empty input produces empty output.

    The result is deterministic for a given key and corpus, regardless of partitioning. Key material
    appears in Spark query plans, and the tables in the shared scratch folder contain raw PII, so
    protect event logs and that folder as strictly as the corpus itself.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    rows = pack_row(
        documents, text=F.col(text_column), fingerprint=F.sha2(text_column, 256)
    )
    extracted = rows.select(
        "fingerprint", F.posexplode(extract_mentions(F.col("text")))
    )
    mentions = materialise(extracted.toDF("fingerprint", "place", "mention").distinct())

    mention, kind = F.col("mention"), F.col("kind")
    surface_forms = (
        mentions.select("mention").distinct().withColumn("kind", mention_kind(mention))
    )
    surface_forms = materialise(
        surface_forms.withColumn("identity", mention_identity(mention, kind))
    )
    surrogates = assign_surrogates(
        surface_forms.select(*_ENTITY_KEY_COLUMNS).distinct(), key
    )
    replacement = format_like_mention(mention, kind, F.col("surrogate")).alias(
        "replacement"
    )
    replacements = surface_forms.join(surrogates, _ENTITY_KEY_COLUMNS).select(
        "mention", "kind", replacement
    )

    by_text = mentions.join(replacements, "mention").groupBy("fingerprint")
    edits = by_text.agg(
        F.sort_array(F.collect_list(F.struct("place", "replacement")))[
            "replacement"
        ].alias("new"),
        F.sort_array(F.collect_set(F.when(kind.endswith("name"), mention))).alias(
            "names"
        ),
    )
    edit_bytes = (
        128 + 16 * F.size("new") + F.octet_length(F.concat_ws("", "new", "names"))
    )
    with_edits = DocumentLookup(edits, ["fingerprint"], edit_bytes).joined_to(
        rows, "left"
    )
    new_values = F.col("new")
    text = F.when(new_values.isNull(), F.col("text")).otherwise(
        _apply_replacements(F.col("text"), new_values)
    )
    result = with_edits.withColumn("row", F.col("row").withField(text_column, text))
    return unpack_row(
        result, n_entities=F.coalesce(F.array_size(new_values), F.lit(0)).cast("long")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a `surrogate` column to distinct (kind, identity) rows.

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it
    matches a real identity or is already assigned. If candidates collide, the smallest identity wins.
    """
    kind, identity = F.col("kind"), F.col("identity")
    given_names = entities.filter(kind == "given_name")
    assignments = [
        given_names.withColumn("surrogate", surrogate_given_name(identity, key))
    ]
    pending = entities.filter(kind != "given_name")
    reserved = pending.select(kind, identity.alias("surrogate"))
    is_available = F.every(identity.isNotNull())
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", propose_surrogate(kind, identity, key, attempt)
        )
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        deduplicated = by_surrogate.agg(
            F.min(identity).alias("identity"), is_available.alias("free")
        )
        accepted = materialise(deduplicated.filter("free").drop("free"))
        assignments.append(accepted)
        pending = materialise(pending.join(accepted, _ENTITY_KEY_COLUMNS, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(accepted.drop("identity"))
    raise RuntimeError(
        "the corpus leaves too few unused IPv4 addresses to serve as surrogates"
    )


def _apply_replacements(text: Column, replacements: Column) -> Column:
    segments = F.split(text, mention_pattern(F.col("names")))
    return F.array_join(
        F.zip_with(segments, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )
