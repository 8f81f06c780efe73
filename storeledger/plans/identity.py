"""People behind customer accounts: accounts that share an e-mail address belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import money_sum, zero_money
from storeledger.operators.components import connected_components


def customer_identity_map(stg_customers: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """One row per account: its person, and how many accounts, orders and how much spend that person has.

    Accounts are the distinct customer ids. An account with several rows has all their addresses; sharing one
    links accounts, also through further ones. Addresses are compared as staged; NULL and empty ones link
    nothing. The person's id is the smallest customer id. Each account is linked to the smallest one of its
    address, so an address shared by thousands gives one link for each, not one for each pair.
    """
    known = stg_customers.where("customer_id is not null")
    uses = known.where("email <> ''").select("email", "customer_id").distinct()
    first = uses.groupBy("email").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    people = connected_components(uses.join(first, "email").select(F.col("customer_id").alias("a"), "b"))
    accounts = known.select("customer_id").distinct().join(people.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    accounts = accounts.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    persons = accounts.join(customer_orders.select("customer_id", "total_orders", "total_spend"), "customer_id", "left").groupBy("person_id").agg(
        F.count("*").alias("person_accounts"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("person_orders"),
        F.coalesce(money_sum("total_spend"), zero_money()).alias("person_lifetime_value"),
    )
    return accounts.join(persons, "person_id").select("customer_id", "person_id", "person_accounts", "person_orders", "person_lifetime_value")
