"""One master id for customers who are known under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import new_workspace, stored
from ledgerlake.operators.groups import linked_groups
from ledgerlake.plans.bronze import PARSE_ERROR, bronze_table, parse_landed
from ledgerlake.plans.silver import SILVER_SPECS, standardise
from ledgerlake.sources.feeds import FEEDS
from ledgerlake.sources.landing import read_landed_text

# What identifies a person, and the rule that a value must meet to do so.
IDENTIFIERS = {"tax_identifier": "INVALID_TAX_ID", "email": "INVALID_EMAIL"}


def known_identifiers(landed: DataFrame) -> DataFrame:
    """(customer_id, kind, value): the valid identifiers that any landed row gives a customer.

    A customer also has rows without a value where an identifier is missing or invalid.
    """
    spec = SILVER_SPECS["customers"]
    rows = standardise(parse_landed(landed, FEEDS["customers"]).where(~F.col(PARSE_ERROR)), spec)
    valid = {rule.code: rule.passes for rule in spec.rules()}
    values = [F.struct(F.lit(kind).alias("kind"), F.when(valid[code], F.col(kind)).alias("value")) for kind, code in IDENTIFIERS.items()]
    return rows.where("customer_id is not null").select("customer_id", F.explode(F.array(*values)).alias("found")).select("customer_id", "found.*").distinct()


def master_customers(known: DataFrame, accounts: DataFrame) -> DataFrame:
    """The master id of every customer in ``known``: the smallest id of all that share identifiers, directly or through others.

    Customers who share an identifier are each linked to the smallest id that
    has it, never to one another, so a value that very many customers give
    yields one link for each of them.
    """
    folder = new_workspace(known.sparkSession, "master-customers")
    known = stored(known, f"{folder}/known")
    shared = known.where("value is not null").groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last"))
    shared = stored(shared.where("b < last").drop("last"), f"{folder}/shared")
    groups = linked_groups(known.join(shared, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b"))

    held = accounts.groupBy("customer_id").agg(F.count("*").alias("held"))
    members = known.select("customer_id").distinct().join(groups.withColumnRenamed("member", "customer_id"), "customer_id", "left")
    members = members.join(held, "customer_id", "left").select("customer_id", F.coalesce("group", "customer_id").alias("group"), "held")
    members = stored(members, f"{folder}/members")
    masters = members.groupBy("group").agg(
        F.min("customer_id").alias("master_id"), F.count("*").alias("group_size"), F.coalesce(F.sum("held"), F.lit(0)).alias("accounts")
    )
    return members.join(stored(masters, f"{folder}/masters"), "group").select("customer_id", "master_id", "group_size", "accounts")


def customer_master(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each customer id with its master id, the size of its group and the accounts of the whole group."""
    landed = read_landed_text(spark, landing_dir, FEEDS["customers"])
    return master_customers(known_identifiers(landed), bronze_table(spark, landing_dir, "accounts"))
