"""Monetary amounts as fixed-point decimals, so sums are exact and independent of row order."""

# At or above this magnitude, doubles lack the precision to round reliably to the nearest cent.
AMOUNT_LIMIT = 10**13
# Spark's sum() adds 10 digits of precision, enough for 10^13 amounts of the maximum size.
AMOUNT_TYPE = "decimal(18, 2)"
TOTAL_TYPE = "decimal(38, 2)"


def round_to_cents(dollars: str) -> str:
    """Round a double's shortest decimal representation to cents, with ties away from zero.

    For example, 1.005 rounds to 1.01 even though the nearest double is slightly below 1.005. Nulls,
    NaNs and magnitudes of at least ``AMOUNT_LIMIT`` yield null, so the cast never overflows.
    """
    return (
        f"CAST(if(abs({dollars}) < {AMOUNT_LIMIT}D, {dollars}, NULL) AS {AMOUNT_TYPE})"
    )


def cast_total(amount: str) -> str:
    """Cast a sum to the reporting type ``TOTAL_TYPE``, replacing null (an empty sum) with 0."""
    return f"CAST(coalesce({amount}, 0) AS {TOTAL_TYPE})"
