"""Customer companies with their contacts and deals, for account managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import crm, crm_sql

COMPANY_OVERVIEW = f"""
WITH objects AS ({crm_sql.CRM_OBJECTS_CURRENT}), links AS ({crm_sql.CRM_ASSOCIATION_BRIDGE}),
typed AS ({crm_sql.CRM_PROPERTY_VALUES}),
linked AS (
  SELECT l.to_id, l.object_type, o.updated_at,
    (SELECT max(value_double) FROM typed t WHERE t.object_type = 'deals' AND l.object_type = 'deals'
       AND t.id = l.id AND t.name = 'amount') AS amount,
    (SELECT bool_or(value_boolean) FROM typed t WHERE t.object_type = 'deals' AND l.object_type = 'deals'
       AND t.id = l.id AND t.name = 'hs_is_closed_won') AS won
  FROM links l JOIN objects o ON o.object_type = l.object_type AND o.id = l.id
  WHERE l.to_type = 'companies' AND l.object_type IN ('contacts', 'deals'))
SELECT c.id, nullif(json_extract_string(c.properties, '$.name'), '') AS name,
  count(*) FILTER (l.object_type = 'contacts') AS contact_count, count(*) FILTER (l.object_type = 'deals') AS deal_count,
  coalesce(sum(l.amount), 0) AS deal_amount, coalesce(sum(l.amount) FILTER (l.won), 0) AS won_amount,
  greatest(c.updated_at, max(l.updated_at)) AS last_change
FROM objects c LEFT JOIN linked l ON l.to_id = c.id
WHERE c.object_type = 'companies' GROUP BY c.id, c.properties, c.updated_at
"""


def company_overview(objects: DataFrame, links: DataFrame, properties: DataFrame) -> DataFrame:
    """One row per current company, from current objects, their links and their typed properties.

    An object linked to several companies counts in full for each; links to
    companies that no longer exist give nothing.  Deals without a readable
    amount count as 0.
    """
    amount = F.when(F.col("name") == "amount", F.col("value_double"))
    won = F.when(F.col("name") == "hs_is_closed_won", F.col("value_boolean"))
    deals = properties.where("object_type = 'deals' AND name IN ('amount', 'hs_is_closed_won')").groupBy(*crm.KEYS).agg(
        F.max(amount).alias("amount"), F.bool_or(won).alias("won"))
    members = links.where("to_type = 'companies' AND object_type IN ('contacts', 'deals')").select(
        *crm.KEYS, F.col("to_id").alias("company"))
    totals = members.join(objects.select(*crm.KEYS, "updated_at"), crm.KEYS).join(deals, crm.KEYS, "left").groupBy("company").agg(
        F.count_if(F.col("object_type") == "contacts").alias("contact_count"),
        F.count_if(F.col("object_type") == "deals").alias("deal_count"),
        F.sum("amount").alias("deal_amount"), F.sum(F.when(F.col("won"), F.col("amount"))).alias("won_amount"),
        F.max("updated_at").alias("linked_change"))
    name = F.nullif(F.from_json("properties", "map<string,string>")["name"], F.lit(""))
    companies = objects.where("object_type = 'companies'").select("id", name.alias("name"), "updated_at")
    numbers = {"contact_count": F.lit(0), "deal_count": F.lit(0), "deal_amount": F.lit(0.0), "won_amount": F.lit(0.0)}
    return companies.join(totals, F.col("id") == F.col("company"), "left").select(
        "id", "name", *[F.coalesce(c, none).alias(c) for c, none in numbers.items()],
        F.greatest("updated_at", "linked_change").alias("last_change"))


def crm_company_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every current company with its contacts, deals, amounts won and latest change."""
    return company_overview(crm.crm_objects_current(spark, root), crm.crm_association_bridge(spark, root),
                            crm.crm_property_values(spark, root))
