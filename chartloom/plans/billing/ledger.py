"""Billing reports over the ledger of charges, payments and transfers. All sums are exact to the cent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.times import utc_date, utc_year
from chartloom.functions.values import to_money, total
from chartloom.operators.ordered import (
    first_per_key,
    running_sum,
    with_running_aggregates,
)
from chartloom.operators.skew import find_hot_keys, lookup_join
from chartloom.schema import LINE_NO
from chartloom.sources.storage import materialize
from chartloom.sources.tables import read_table

# Transfers also have an amount, but are excluded because they only move the balance of an existing charge.
CHARGE_AMOUNT_SQL = "IF(txn_type = 'CHARGE', amount, NULL)"


def deduplicate_transactions(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return ``line_no`` and ``columns`` from the first row per transaction id. Rows with a null id are all kept."""
    keyed = ledger.withColumn(
        "unidentified", F.expr(f"IF(id IS NULL, {LINE_NO}, NULL)")
    )
    return first_per_key(keyed, ["id", "unidentified"], [LINE_NO, *columns]).drop(
        "id", "unidentified"
    )


def claim_balances(
    spark: SparkSession, data_dir: str, day: date = date(2026, 1, 1)
) -> DataFrame:
    """Compute each claim's charges, payments, adjustments and balance, plus its days open as of ``day``."""
    columns = [
        "claimid",
        "patientid",
        "txn_type",
        "amount",
        "payments",
        "adjustments",
        "fromdate",
    ]
    transactions = deduplicate_transactions(
        read_table(spark, data_dir, "claims_transactions"), *columns
    )
    claims = (
        transactions.dropna(subset="claimid")
        .groupBy("claimid")
        .agg(
            F.min_by("patientid", LINE_NO).alias("patientid"),
            total(F.expr(CHARGE_AMOUNT_SQL)).alias("charged"),
            total("payments").alias("paid"),
            total("adjustments").alias("adjusted"),
            F.min("fromdate").alias("opened"),
        )
        .withColumn("balance", to_money(F.expr("charged - paid - adjusted")))
    )
    return claims.select(
        "claimid",
        "patientid",
        "charged",
        "paid",
        "adjusted",
        "balance",
        F.expr(
            "CASE WHEN balance > 0 THEN 'open' WHEN balance = 0 THEN 'settled' ELSE 'overpaid' END AS status"
        ),
        "opened",
        F.when(F.col("balance") > 0, F.datediff(F.lit(day), utc_date("opened"))).alias(
            "days_open"
        ),
    )


def patient_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each patient's transactions chronologically and compute the running balance after each."""
    ledger = read_table(spark, data_dir, "claims_transactions")
    transactions = deduplicate_transactions(
        ledger, "patientid", "fromdate", "txn_type", "amount", "payments", "adjustments"
    )
    net_change = to_money(
        to_money(F.expr(CHARGE_AMOUNT_SQL))
        - to_money("payments")
        - to_money("adjustments")
    )
    statement = with_running_aggregates(
        transactions.dropna(subset="patientid").select(
            LINE_NO, "patientid", "fromdate", net_change.alias("net_change")
        ),
        ["patientid"],
        ["fromdate", LINE_NO],
        {
            "entry_no": running_sum(F.lit(1)),
            "balance": running_sum(F.col("net_change")),
        },
        hot=find_hot_keys(ledger, ["patientid"]),
    )
    return statement.select(
        LINE_NO,
        "patientid",
        "entry_no",
        "fromdate",
        "net_change",
        to_money("balance").alias("balance"),
    )


def transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each balance transfer to its counterpart, flagging missing or ambiguous matches and amount mismatches.

    Counterparts are pre-aggregated to a count and the first row per charge, so duplicate join keys cause no fan-out.
    """
    columns = ["txn_type", "claimid", "chargeid", "transferoutid", "transfers"]
    transactions = deduplicate_transactions(
        read_table(spark, data_dir, "claims_transactions"), *columns
    )
    transfers = materialize(
        transactions.where("txn_type IN ('TRANSFERIN', 'TRANSFEROUT')").select(
            LINE_NO,
            "txn_type",
            "claimid",
            F.expr("txn_type = 'TRANSFERIN' AS incoming"),
            F.expr("IF(txn_type = 'TRANSFERIN', transferoutid, chargeid) AS charge"),
            to_money("transfers").alias("moved"),
        )
    )
    counterparts = (
        transfers.dropna(subset="charge")
        .groupBy("charge", F.expr("NOT incoming AS incoming"))
        .agg(
            F.count("*").alias("partners"),
            F.min(LINE_NO).alias("partner_line_no"),
            F.min_by("moved", LINE_NO).alias("partner_moved"),
        )
    )
    return lookup_join(
        transfers, counterparts, ["charge", "incoming"], "left"
    ).selectExpr(
        LINE_NO,
        "txn_type",
        "claimid",
        "coalesce(partners, 0) AS partners",
        "partner_line_no",
        "CAST(moved - partner_moved AS DECIMAL(18, 2)) AS difference",
        """CASE WHEN partners IS NULL THEN 'unmatched' WHEN partners > 1 THEN 'ambiguous'
           WHEN moved != partner_moved THEN 'amount_differs' ELSE 'matched' END AS status""",
    )


def facility_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims, charges and payments by facility, provider and year, with subtotals and a grand total."""
    columns = [
        "placeofservice",
        "providerid",
        "fromdate",
        "claimid",
        "txn_type",
        "amount",
        "payments",
    ]
    transactions = deduplicate_transactions(
        read_table(spark, data_dir, "claims_transactions"), *columns
    )
    rollup_columns = ["placeofservice", "providerid", "calendar_year"]
    level_sql = """CASE WHEN grouping(placeofservice) = 1 THEN 'all' WHEN grouping(providerid) = 1 THEN 'facility'
        WHEN grouping(calendar_year) = 1 THEN 'provider' ELSE 'year' END AS total_level"""
    totals = (
        transactions.withColumn("calendar_year", utc_year("fromdate"))
        .rollup(*rollup_columns)
        .agg(
            F.expr(level_sql),
            F.count_distinct("claimid").alias("claims"),
            total(F.expr(CHARGE_AMOUNT_SQL)).alias("charged"),
            total("payments").alias("paid"),
        )
    )
    collection_rate_sql = (
        "try_divide(CAST(paid AS DOUBLE), CAST(charged AS DOUBLE)) AS collection_rate"
    )
    return totals.selectExpr(
        "total_level", *rollup_columns, "claims", "charged", "paid", collection_rate_sql
    )
