"""Engagement and contact flag roll-ups, and their concurrence with predictions.

Flag rules are data: each output column names a LIKE pattern (``_`` is a
one-character wildcard, ``%`` any run; matching is case-sensitive) and
whether the flag must still be open.  One aggregation per account computes
every column at once with boolean ``bool_or`` (hash-aggregated) and the two
label columns with string ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.columns import strip_blanks
from donorlens.operators import stats

# Engagement columns that define the flag universe: (column, LIKE pattern, must be open).
UNIVERSE_RULES = (
    ("md_group", "MD_GROUP%", True),
    ("dev_tfp", "MD_TFP_HIGH", True),
    ("mls", "MLS%", True),
    ("reg_council", "REGCOUNCIL%", True),
    ("nat_council", "NPROLE_COUNCIL", True),
    ("board_or_emeritus", "NPROLE_BOARD%", True),
    ("vet_council", "NPROLE_VETCOUNCIL", True),
    ("cf_group", "CF_GROUP_%", False),
)
# Superfund flags also admit an account to the universe while open.
SUPERFUND_PATTERN = "SF_%"
PLANNED_GIFT_CODE = "SF_GROUP5_PLG_PROSP_FY24"
# Contact restrictions, open or ended: (column, exact code).
CONTACT_RULES = (
    ("solicit_no_mail", "SOLICIT_NO_MAIL"),
    ("no_email", "NO_EMAIL"),
    ("np_role_staff", "NPROLE_STAFF"),
)
ROLLUP_COLUMNS = (
    "solicit_no_mail",
    "no_email",
    "md_group",
    "dev_tfp",
    "mls",
    "reg_council",
    "nat_council",
    "vet_council",
    "cf_group",
    "board_or_emeritus",
    "superfund",
    "superfund_plannedgift",
    "np_role_staff",
)
CONCURRENCE_COLUMNS = (
    "md_group",
    "dev_tfp",
    "mls",
    "reg_council",
    "nat_council",
    "vet_council",
    "cf_group",
    "board_or_emeritus",
    "superfund",
    "superfund_plannedgift",
    "np_role_staff",
)
# The planned-gift label that the concurrence report counts as a plain 'Y'.
PLANNED_GIFT_LABEL = "Superfund Planned Giving Prospect FY24"
MISSING_LABEL = "None"
# Label cleaning: delete these texts in order, trimming after the second and the third.
LABEL_DELETIONS = ("Superfund", " Prospect", " FY24")


def _yn(flag: F.Column) -> F.Column:
    return F.when(flag, F.lit("Y")).otherwise(F.lit("N"))


def account_flag_state(flags: DataFrame) -> DataFrame:
    """Per account: universe membership and every roll-up column, in one aggregation."""
    code = F.col("flagstd_code")
    name = F.col("flagstd_name")
    is_open = F.col("end_date").isNull()
    matches = {col: code.like(pattern) & (is_open if needs_open else F.lit(True)) for col, pattern, needs_open in UNIVERSE_RULES}
    sf_open = code.like(SUPERFUND_PATTERN) & is_open
    in_universe = sf_open
    for cond in matches.values():
        in_universe = in_universe | cond
    aggs = [F.bool_or(in_universe).alias("in_universe")]
    aggs += [F.bool_or(cond).alias(col) for col, cond in matches.items()]
    aggs += [
        F.max(F.when(sf_open, name)).alias("_sf_open"),
        F.max(F.when(code.like(SUPERFUND_PATTERN) & (code != PLANNED_GIFT_CODE), name)).alias("_sf_any"),
        F.max(F.when(sf_open & code.like(PLANNED_GIFT_CODE), name)).alias("_pg_open"),
        F.max(F.when(code.like(PLANNED_GIFT_CODE), name)).alias("_pg_any"),
    ]
    aggs += [F.bool_or(code == exact).alias(col) for col, exact in CONTACT_RULES]
    return flags.groupBy("account_id").agg(*aggs)


def _rollup_columns(state_prefix: str = "") -> list[F.Column]:
    def c(name):
        return F.col(f"{state_prefix}{name}")

    cols = {col: _yn(F.coalesce(c(col), F.lit(False))) for col, _, _ in UNIVERSE_RULES}
    cols.update({col: _yn(F.coalesce(c(col), F.lit(False))) for col, _ in CONTACT_RULES})
    cols["superfund"] = F.coalesce(c("_sf_open"), c("_sf_any"))
    cols["superfund_plannedgift"] = F.coalesce(c("_pg_open"), c("_pg_any"))
    return [cols[name].alias(name) for name in ROLLUP_COLUMNS]


def open_flag_rollup(flags: DataFrame) -> DataFrame:
    """One row per universe account with the thirteen roll-up columns."""
    state = account_flag_state(flags)
    return state.where(F.col("in_universe")).select("account_id", *_rollup_columns())


def predicted_accounts(profiles: DataFrame, predicted: DataFrame) -> DataFrame:
    """Profiles (account and family) of the predicted households."""
    return profiles.join(predicted.select("family_id"), "family_id", "left_semi").select("account_id", "family_id")


def engagement_flags(
    profiles: DataFrame,
    addresses: DataFrame,
    flags: DataFrame,
    predicted: DataFrame,
    keep_unflagged: bool = False,
) -> DataFrame:
    """Flag roll-up per predicted account and address row.

    By default only universe accounts appear (shares are then over flagged
    accounts); ``keep_unflagged`` keeps every predicted account with an
    address, its universe columns 'N'.
    """
    accounts = predicted_accounts(profiles, predicted)
    scoped = flags.join(accounts.select("account_id"), "account_id", "left_semi")
    state = account_flag_state(scoped)
    if keep_unflagged:
        base = accounts.join(state, "account_id", "left")
    else:
        base = accounts.join(state.where(F.col("in_universe")), "account_id", "inner")
    located = base.join(addresses.select("account_id", "city", "state_code", "zipcode"), "account_id", "inner")
    return located.select(
        "family_id", "account_id", "city", F.col("state_code").alias("state"), "zipcode", *_rollup_columns()
    )


def flag_concurrence(flag_table: DataFrame) -> DataFrame:
    """Count and share of each value of the eleven flag columns over the table's rows."""
    filled = flag_table.select(
        *[
            (
                F.when(F.col(c) == PLANNED_GIFT_LABEL, F.lit("Y")).otherwise(F.coalesce(F.col(c), F.lit(MISSING_LABEL)))
                if c == "superfund_plannedgift"
                else F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LABEL))
            ).alias(c)
            for c in CONCURRENCE_COLUMNS
        ]
    )
    return stats.value_shares(filled, list(CONCURRENCE_COLUMNS))


def clean_label(col: str | F.Column) -> F.Column:
    """Delete 'Superfund', then ' Prospect', trim, delete ' FY24', trim (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    first, second, third = LABEL_DELETIONS
    c = F.replace(c, F.lit(first), F.lit(""))
    c = strip_blanks(F.replace(c, F.lit(second), F.lit("")))
    return strip_blanks(F.replace(c, F.lit(third), F.lit("")))


def clean_flag_labels(flag_table: DataFrame) -> DataFrame:
    labels = flag_table.where(F.col("superfund").isNotNull()).select("superfund").distinct()
    return labels.select("superfund", clean_label("superfund").alias("superfund_clean"))


_ROLLUP_SELECT = """
  bool_or(code LIKE 'SF_%' AND end_date IS NULL OR code LIKE 'MD_GROUP%' AND end_date IS NULL
          OR code LIKE 'MD_TFP_HIGH' AND end_date IS NULL OR code LIKE 'MLS%' AND end_date IS NULL
          OR code LIKE 'REGCOUNCIL%' AND end_date IS NULL OR code LIKE 'NPROLE_COUNCIL' AND end_date IS NULL
          OR code LIKE 'NPROLE_BOARD%' AND end_date IS NULL OR code = 'NPROLE_VETCOUNCIL' AND end_date IS NULL
          OR code LIKE 'CF_GROUP_%') AS in_universe,
  CASE WHEN bool_or(code = 'SOLICIT_NO_MAIL') THEN 'Y' ELSE 'N' END AS solicit_no_mail,
  CASE WHEN bool_or(code = 'NO_EMAIL') THEN 'Y' ELSE 'N' END AS no_email,
  CASE WHEN bool_or(code LIKE 'MD_GROUP%' AND end_date IS NULL) THEN 'Y' ELSE 'N' END AS md_group,
  CASE WHEN bool_or(code LIKE 'MD_TFP_HIGH' AND end_date IS NULL) THEN 'Y' ELSE 'N' END AS dev_tfp,
  CASE WHEN bool_or(code LIKE 'MLS%' AND end_date IS NULL) THEN 'Y' ELSE 'N' END AS mls,
  CASE WHEN bool_or(code LIKE 'REGCOUNCIL%' AND end_date IS NULL) THEN 'Y' ELSE 'N' END AS reg_council,
  CASE WHEN bool_or(code LIKE 'NPROLE_COUNCIL' AND end_date IS NULL) THEN 'Y' ELSE 'N' END AS nat_council,
  CASE WHEN bool_or(code = 'NPROLE_VETCOUNCIL' AND end_date IS NULL) THEN 'Y' ELSE 'N' END AS vet_council,
  CASE WHEN bool_or(code LIKE 'CF_GROUP_%') THEN 'Y' ELSE 'N' END AS cf_group,
  CASE WHEN bool_or(code LIKE 'NPROLE_BOARD%' AND end_date IS NULL) THEN 'Y' ELSE 'N' END AS board_or_emeritus,
  coalesce(max(CASE WHEN code LIKE 'SF_%' AND end_date IS NULL THEN flagstd_name END),
           max(CASE WHEN code LIKE 'SF_%' AND code <> 'SF_GROUP5_PLG_PROSP_FY24' THEN flagstd_name END)) AS superfund,
  coalesce(max(CASE WHEN code LIKE 'SF_GROUP5_PLG_PROSP_FY24' AND end_date IS NULL THEN flagstd_name END),
           max(CASE WHEN code LIKE 'SF_GROUP5_PLG_PROSP_FY24' THEN flagstd_name END)) AS superfund_plannedgift,
  CASE WHEN bool_or(code = 'NPROLE_STAFF') THEN 'Y' ELSE 'N' END AS np_role_staff
"""

OPEN_FLAG_ROLLUP_SQL = (
    "WITH st AS (SELECT account_id, "
    + _ROLLUP_SELECT
    + """ FROM (SELECT *, flagstd_code AS code FROM account_flags) GROUP BY account_id)
SELECT account_id, solicit_no_mail, no_email, md_group, dev_tfp, mls, reg_council, nat_council, vet_council,
       cf_group, board_or_emeritus, superfund, superfund_plannedgift, np_role_staff
FROM st WHERE in_universe
"""
)


def _engagement_sql(keep_unflagged: bool) -> str:
    from donorlens.plans.prospects import _PREDICTED_CTE

    universe_filter = "" if keep_unflagged else "WHERE st.in_universe"
    join = "LEFT JOIN" if keep_unflagged else "JOIN"

    def yn(c: str) -> str:
        return f"coalesce(st.{c}, 'N') AS {c}"

    return (
        "WITH "
        + _PREDICTED_CTE
        + """, acc AS (SELECT account_id, family_id FROM profiles WHERE family_id IN (SELECT family_id FROM predicted)),
st AS (SELECT account_id, """
        + _ROLLUP_SELECT
        + f""" FROM (SELECT *, flagstd_code AS code FROM account_flags WHERE account_id IN (SELECT account_id FROM acc))
        GROUP BY account_id)
SELECT acc.family_id, acc.account_id, a.city, a.state_code AS state, a.zipcode,
       {yn('solicit_no_mail')}, {yn('no_email')}, {yn('md_group')}, {yn('dev_tfp')}, {yn('mls')},
       {yn('reg_council')}, {yn('nat_council')}, {yn('vet_council')}, {yn('cf_group')}, {yn('board_or_emeritus')},
       st.superfund, st.superfund_plannedgift, {yn('np_role_staff')}
FROM acc {join} st ON st.account_id = acc.account_id
JOIN postal_addresses a ON a.account_id = acc.account_id
{universe_filter}
"""
    )


ENGAGEMENT_FLAGS_SQL = _engagement_sql(False)
ENGAGEMENT_FLAGS_KEEP_UNFLAGGED_SQL = _engagement_sql(True)

FLAG_CONCURRENCE_SQL = (
    "WITH ef AS ("
    + ENGAGEMENT_FLAGS_SQL
    + """),
filled AS (
  SELECT coalesce(md_group, 'None') md_group, coalesce(dev_tfp, 'None') dev_tfp, coalesce(mls, 'None') mls,
         coalesce(reg_council, 'None') reg_council, coalesce(nat_council, 'None') nat_council,
         coalesce(vet_council, 'None') vet_council, coalesce(cf_group, 'None') cf_group,
         coalesce(board_or_emeritus, 'None') board_or_emeritus, coalesce(superfund, 'None') superfund,
         CASE WHEN superfund_plannedgift = 'Superfund Planned Giving Prospect FY24' THEN 'Y'
              ELSE coalesce(superfund_plannedgift, 'None') END superfund_plannedgift,
         coalesce(np_role_staff, 'None') np_role_staff
  FROM ef
),
longv AS (UNPIVOT filled ON COLUMNS(*) INTO NAME flag VALUE value)
SELECT flag, value, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY flag) AS share
FROM longv GROUP BY flag, value
"""
)

CLEAN_FLAG_LABELS_SQL = (
    "WITH ef AS ("
    + ENGAGEMENT_FLAGS_SQL
    + """)
SELECT DISTINCT superfund,
       trim(replace(trim(replace(replace(superfund, 'Superfund', ''), ' Prospect', '')), ' FY24', '')) AS superfund_clean
FROM ef WHERE superfund IS NOT NULL
"""
)
