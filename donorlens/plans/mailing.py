"""The mailing list of prospect households, and why others are left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.plans.extract import MAILABLE_ADDRESSES_SQL, PUBLISHED_NAME_FALLBACK_SQL, mailable_addresses, published_name_fallback
from donorlens.plans.prospects import PROSPECT_LIST_SQL

NO_MAIL_CODE = "SOLICIT_NO_MAIL"
NO_MAIL_STATUS = "DO_NOT_MAIL"
MAILING_COLUMNS = ("family_id", "household_address_line", "household_salutation", "street", "city", "state", "zipcode")


def addressed_prospects(
    prospects: DataFrame, profiles: DataFrame, addresses: DataFrame, regions: DataFrame, flags: DataFrame, published: DataFrame
) -> DataFrame:
    """Every prospect household with its names, address and ``reason``.

    ``reason`` says why the household can't be mailed: it asked for no contact
    or no mail, or has no complete address.  It is NULL for those on the list.
    """
    complete = F.col("street").isNotNull() & F.col("city").isNotNull() & F.col("zipcode").isNotNull()
    allowed = F.coalesce(F.col("address_contact_status") != NO_MAIL_STATUS, F.lit(True))
    place = F.struct("street", "city", "state", "zipcode")
    usable = mailable_addresses(addresses, regions).where(complete & allowed).groupBy(F.col("account_id").alias("family_id")).agg(
        F.min_by(place, "address_id").alias("address")
    )
    no_mail = flags.where(F.col("flagstd_code") == NO_MAIL_CODE).select(F.col("account_id").alias("family_id")).distinct()
    heads = profiles.where("account_id = family_id").select("family_id", "do_not_contact")
    rows = (
        prospects.select("family_id").join(heads, "family_id", "left")
        .join(no_mail.withColumn("no_mail", F.lit(True)), "family_id", "left")
        .join(usable, "family_id", "left")
        .join(published_name_fallback(profiles, published), "family_id", "left")
    )
    reason = (
        F.when(F.col("do_not_contact") == "Y", "do_not_contact")
        .when(F.col("no_mail"), "no_mail")
        .when(F.col("address").isNull(), "no_address")
    )
    return rows.select("*", "address.*", reason.alias("reason")).select(*MAILING_COLUMNS, "reason")


PROSPECT_MAILING_LIST_SQL = f"""
WITH usable AS (
  SELECT * FROM ({MAILABLE_ADDRESSES_SQL})
  WHERE street IS NOT NULL AND city IS NOT NULL AND zipcode IS NOT NULL
    AND address_contact_status IS DISTINCT FROM 'DO_NOT_MAIL'
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY address_id) = 1
)
SELECT l.family_id, n.household_address_line, n.household_salutation, a.street, a.city, a.state, a.zipcode
FROM ({PROSPECT_LIST_SQL}) l
JOIN profiles p ON p.account_id = l.family_id
JOIN usable a ON a.account_id = l.family_id
JOIN ({PUBLISHED_NAME_FALLBACK_SQL}) n ON n.family_id = l.family_id
WHERE p.do_not_contact IS DISTINCT FROM 'Y'
  AND NOT EXISTS (SELECT 1 FROM account_flags f WHERE f.account_id = l.family_id AND f.flagstd_code = 'SOLICIT_NO_MAIL')
"""
