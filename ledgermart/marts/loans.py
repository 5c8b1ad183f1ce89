"""The loan-holiday mart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermart.operators.joins import left_join_many_to_many
from ledgermart.schemas import LOAN_MART


def build_loan_holiday_info(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join each deal version to the holiday and product versions with the same start date.

    Duplicate join keys multiply rows, and unmatched deals are kept. The effective dates come from the
    holiday, so they are null for deals without one; ``deal_from_date`` is the deal version's start date.
    """
    deal_versions = deals.drop("effective_to_date").withColumnsRenamed(
        {"effective_from_date": "deal_from_date", "deal_num": "deal_number"}
    )
    product_names = products.selectExpr(
        "product_rk", "effective_from_date AS deal_from_date", "product_name"
    )
    holiday_terms = holidays.selectExpr("*", "effective_from_date AS deal_from_date")
    with_products = left_join_many_to_many(
        deal_versions, product_names, ["product_rk", "deal_from_date"]
    )
    return left_join_many_to_many(
        with_products, holiday_terms, ["deal_rk", "deal_from_date"]
    ).selectExpr(*LOAN_MART.columns)
