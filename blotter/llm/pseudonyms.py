"""Replace personal identifiers with format-preserving pseudonyms, in one pass without a shuffle.

Pseudonyms come from a keyed permutation, so they are consistent across documents, never collide,
and need no lookup table. Anyone with the key can recover the original values.
Key-derived values appear as literals in the query plan, so treat plans and event logs as secrets too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.llm.expressions import bind, with_struct_fields
from blotter.llm.feistel import FeistelCipher
from blotter.llm.identifiers import IDENTIFIER_TYPES, IdentifierType, interleave


def pseudonymise(
    documents: DataFrame,
    key: str,
    id_types: Sequence[IdentifierType] = IDENTIFIER_TYPES,
) -> DataFrame:
    """Pseudonymise `text` and add or overwrite `replacements`, listing each `kind` and new `value` in text order.

    Only values that pass their type's validation are replaced, and text length is preserved. Rows are processed
    independently, so null ids and duplicates pass through. Null and empty texts are unchanged, with no replacements.
    """
    return _replace_identifiers(documents, FeistelCipher(key), id_types)


def depseudonymise(
    documents: DataFrame,
    key: str,
    id_types: Sequence[IdentifierType] = IDENTIFIER_TYPES,
) -> DataFrame:
    """Reverse `pseudonymise`, given the same key and identifier types."""
    return _replace_identifiers(documents, FeistelCipher(key, inverse=True), id_types)


def _replace_identifiers(
    documents: DataFrame, cipher: FeistelCipher, id_types: Sequence[IdentifierType]
) -> DataFrame:
    if not cipher.key or not id_types:
        raise ValueError("Pseudonyms need a key and at least one kind of identifier.")
    text = F.col("text")
    pattern = (
        r"(?<![\p{L}\p{N}])(?:"
        + "|".join(id_type.pattern for id_type in id_types)
        + ")"
    )

    def build_replacement(value: Column) -> Column:
        """Return the (`kind`, `value`) replacement for a match. Invalid values are unchanged and have a null `kind`."""
        cases = [
            F.when(
                value.rlike(f"^(?:{id_type.pattern})$"),
                F.when(
                    id_type.is_valid(value),
                    named_struct(
                        kind=F.lit(id_type.name), value=id_type.pseudonym(value, cipher)
                    ),
                ),
            )
            for id_type in id_types
        ]
        return F.coalesce(
            *cases, named_struct(kind=F.lit(None).cast("string"), value=value)
        )

    def apply_replacements(replacements: Column) -> Column:
        new_text = F.when(
            F.size(replacements) > 0,
            interleave(F.split(text, pattern), replacements.value),
        ).otherwise(text)
        return named_struct(
            text=new_text,
            replacements=F.filter(replacements, lambda item: item.kind.isNotNull()),
        )

    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    return with_struct_fields(
        documents, bind(F.transform(matches, build_replacement), apply_replacements)
    )
