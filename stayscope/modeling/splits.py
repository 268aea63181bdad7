"""Stratified train/test splits and cross-validation folds for customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from stayscope.functions.sql import literal, named_columns
from stayscope.operators.ordering import add_shuffled_positions

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
# Maximum size, in 64-bit words, of the broadcast Bloom filter of holdout customers.
SIEVE_WORDS = 1 << 20


def assign_split(
    customers: DataFrame,
    seed: int = SEED,
    test_share: float = TEST_SHARE,
    folds: int = FOLDS,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training customers, a zero-based ``fold``.

    Assignment is stratified by churn class, so both splits and all folds match the overall churn
    rate to within one customer. Unlike ``randomSplit``, the result depends only on the ids, the
    classes and the seed.
    """
    if not 0 <= test_share < 1 or folds < 2:
        raise ValueError(
            "a split needs a test share from 0 to under 1 and at least two folds"
        )
    test_size = f"bigint(rint(group_size * {literal(float(test_share))}))"
    return add_shuffled_positions(
        customers, "customer_id", seed, ["churn_flag"]
    ).select(
        *customers.columns,
        *named_columns(
            split=f"if(position < {test_size}, 'test', 'train')",
            fold=f"if(position < {test_size}, NULL, int(position % {folds}))",
        ),
    )


def assign_folds(
    customers: DataFrame, seed: int = SEED, folds: int = FOLDS
) -> DataFrame:
    """Assign every customer a stratified ``fold``, without holding out a test set."""
    return assign_split(customers, seed, test_share=0, folds=folds).drop("split")


def _select_holdout_ids(members: DataFrame) -> DataFrame:
    return members.filter("split = 'test'").select("customer_id").distinct()


def holdout_customers(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Return the customers marked 'test' in a stored membership table, ignoring repeat entries.

    A bounded-size Bloom filter drops most other customers before the exact join's shuffle.
    """
    word_index = f"pmod(shiftright(xxhash64(string(customer_id)), 6), {SIEVE_WORDS})"
    bitmask = "shiftleft(1L, int(xxhash64(string(customer_id)) & 63))"
    test_members = members.filter("split = 'test'")
    bloom_filter = test_members.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bitmask})")
    )
    might_contain = expr(f"{word_index} = _word AND (_bits & {bitmask}) <> 0")
    prefiltered = customers.join(broadcast(bloom_filter), might_contain, "left_semi")
    return prefiltered.join(_select_holdout_ids(members), "customer_id", "left_semi")


def select_training_customers(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Return non-holdout customers. Those listed in both splits are excluded to prevent leakage."""
    return customers.join(_select_holdout_ids(members), "customer_id", "left_anti")


def add_training_flag(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Add a ``trains`` flag that is true for the rows ``select_training_customers`` returns."""
    holdout_flags = _select_holdout_ids(members).selectExpr(
        "customer_id", "false AS trains"
    )
    return customers.join(holdout_flags, "customer_id", "left").fillna({"trains": True})
