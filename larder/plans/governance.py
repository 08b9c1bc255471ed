"""Personal-data governance: detection, classification tags and pseudonymisation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import trim_text

# E-mail: one '@', something other than spaces before it, and a dot-separated domain
# whose last label has at least two letters.
EMAIL_PATTERN = r"^[^@]*[^\s@][^@]*@[^\s@.]+(\.[^\s@.]+)*\.\p{L}{2,}$"
# Phone: what is left after removing spaces, dots, hyphens and parentheses is an
# optional leading '+' and 7 to 15 digits.
PHONE_SEPARATORS = r"[ .()\-]"
PHONE_PATTERN = r"^\+?[0-9]{7,15}$"
# Street address: 1 to 5 digits, a space, a word, and a street-type word.
ADDRESS_START = r"^[0-9]{1,5} [\p{L}\p{N}]"
STREET_WORDS = ("street", "road", "avenue", "lane", "way", "court", "row", "terrace", "drive")
ADDRESS_WORD = r"(?i)\b(" + "|".join(STREET_WORDS) + r")\b"


def looks_like_email(c: "F.Column") -> "F.Column":
    return c.rlike(EMAIL_PATTERN)


def looks_like_phone(c: "F.Column") -> "F.Column":
    return F.regexp_replace(c, PHONE_SEPARATORS, "").rlike(PHONE_PATTERN)


def looks_like_address(c: "F.Column") -> "F.Column":
    return c.rlike(ADDRESS_START) & c.rlike(ADDRESS_WORD)


def scan_pii(df: DataFrame) -> DataFrame:
    """Per text column: non-NULL values and how many look like e-mails, phones, addresses.

    Values are trimmed of Unicode white space first. All columns are counted in
    one aggregation pass; only the one-row result is reshaped.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    measures = []
    for i, name in enumerate(text_cols):
        v = trim_text(name)
        measures += [
            F.count(name).alias(f"v{i}"),
            F.count_if(looks_like_email(v)).alias(f"e{i}"),
            F.count_if(looks_like_phone(v)).alias(f"p{i}"),
            F.count_if(looks_like_address(v)).alias(f"a{i}"),
        ]
    row = df.agg(*measures)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"v{i}").cast("long").alias("values"),
            F.col(f"e{i}").cast("long").alias("emails"),
            F.col(f"p{i}").cast("long").alias("phones"),
            F.col(f"a{i}").cast("long").alias("addresses"),
        )
        for i, name in enumerate(text_cols)
    ]
    return row.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


# Classification of the personal columns of the customer tables.
CUSTOMER_TAGS: dict[str, str] = {
    "first_name": "pii.name",
    "last_name": "pii.name",
    "email": "pii.email",
    "phone": "pii.phone",
    "date_of_birth": "pii.birth_date",
    "gender": "pii.demographic",
    "address_line1": "pii.address",
    "city": "pii.location",
    "state_province": "pii.location",
    "postal_code": "pii.location",
}


def tag_columns(df: DataFrame, tags: Mapping[str, str] = CUSTOMER_TAGS) -> DataFrame:
    """Attach classification tags as column metadata; returns the tagged frame.

    Tags travel with the schema (``StructField.metadata['classification']``),
    so writers and readers downstream can see them. Labels only: this does not
    enforce access.
    """
    out = df
    for column, tag in tags.items():
        if column in df.columns:
            out = out.withMetadata(column, {"classification": tag})
    return out


def list_tags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List every tagged column of the given tables with its tag and value counts.

    Tags are read from the schemas; value counts come from one aggregation
    pass per table.
    """
    parts = []
    for table, df in tables.items():
        tagged = [
            (f.name, f.dataType.simpleString(), f.metadata["classification"])
            for f in df.schema.fields
            if "classification" in f.metadata
        ]
        if not tagged:
            continue
        row = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(name).alias(f"n{i}") for i, (name, _, _) in enumerate(tagged)]
        )
        entries = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.lit(tag).alias("classification"),
                F.col(f"n{i}").cast("long").alias("non_null_values"),
            )
            for i, (name, dtype, tag) in enumerate(tagged)
        ]
        parts.append(
            row.select(F.lit(table).alias("table_name"), F.col("_rows").cast("long").alias("rows"), F.explode(F.array(*entries)).alias("s"))
            .select("table_name", "s.column_name", "s.data_type", "s.classification", "rows", "s.non_null_values")
        )
    return reduce(DataFrame.unionByName, parts)


HEX_DIGITS, OTHER_LETTERS = "0123456789abcdef", "ghijklmnopqrstuv"


def pseudonym(c: "F.Column", secret: str = "") -> "F.Column":
    """A stable pseudonym: a SHA-256 digest spelled in sixteen letters, or else in hexadecimal digits.

    Equal inputs give equal outputs on every run, different inputs different
    outputs (up to SHA-256 collisions). The digits are used for inputs made of nothing but
    the sixteen letters, so no output contains its input. NULL stays NULL. ``secret``
    keys the digest so pseudonyms cannot be recomputed from guessed values.
    """
    digest = F.sha2(F.concat(F.lit(secret), c), 256)
    return F.when(c.rlike(f"^[{OTHER_LETTERS}]*$"), digest).otherwise(
        F.translate(digest, HEX_DIGITS, OTHER_LETTERS)
    )


def mask_pii_customers(customers: DataFrame, secret: str = "") -> DataFrame:
    """The customer dimension with names and e-mails replaced by stable pseudonyms."""
    return customers.withColumns({name: pseudonym(F.col(name), secret) for name in ("first_name", "last_name", "email")})
