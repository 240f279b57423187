"""Typing of the compound fields read from feed files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that the feed's producers and consumers treat as missing values
# (the default NA markers of the pandas CSV reader the feed was designed for),
# in addition to the empty field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Headings of the four compound columns every chemicals file must carry,
# in the order the registry stores them.
REQUIRED_HEADINGS = ("Compound ID", "SMILES", "Standard InChi", "Standard InChiKey")

# Longest standard InChIKey the registry column accepts.
INCHIKEY_MAX_LENGTH = 27

INT_MAX = 2147483647


def null_tokens_to_null(text: Column) -> Column:
    """Return NULL for a missing-value token, else the text unchanged."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def compound_id_of_text(id_text: Column) -> Column:
    """The id as INT when it is 1 to 10 ASCII digits of value at most 2^31-1.

    Anything else (a decimal point, a prefix, a sign, spaces, an overflow or
    NULL) gives NULL, which a load treats as a bad id.
    """
    digits = id_text.rlike(r"^[0-9]{1,10}\z")
    as_long = id_text.try_cast("bigint")
    return F.when(digits & (as_long <= INT_MAX), as_long.cast("int"))


def load_problem(has_all_columns: Column, compound_id: Column, std_inchikey: Column) -> Column:
    """Why a feed line must fail a load, or NULL when it may be loaded.

    The first matching reason wins: a file header lacking a required heading,
    then an id that is not a valid INT, then an InChIKey over 27 characters.
    """
    return (
        F.when(~has_all_columns, F.lit("missing_column"))
        .when(compound_id.isNull(), F.lit("bad_id"))
        .when(F.length(std_inchikey) > INCHIKEY_MAX_LENGTH, F.lit("long_key"))
    )
