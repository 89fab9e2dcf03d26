"""Jobs over free text: addresses, masking, personal data and characters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeeper.functions import emails as E
from rowkeeper.functions import patterns as P
from rowkeeper.operators import chars as CH
from rowkeeper.operators import emails as EM
from rowkeeper.operators import mask as MK
from rowkeeper.operators.access import salted_key
from rowkeeper.operators.people import email_groups
from rowkeeper.operators.similar import one_edit_pairs
from rowkeeper.plans.common import load
from rowkeeper.plans.definition_jobs import definitions
from rowkeeper.session import mask_salt, run_dir
from rowkeeper.sources import store


def email_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised addresses of accounts and, per person address, the account kept."""
    out = email_groups(load(spark, folder, "accounts"))
    path = f"{run_dir(spark, 'email_cleanup')}/cleaned"
    out.write.parquet(path)
    return spark.read.parquet(path)


def dedup_by_email(spark: SparkSession, folder: str) -> DataFrame:
    """One account per person address with the number of accounts it stands
    for; accounts without a valid address all stay."""
    return EM.dedup_by_email(load(spark, folder, "accounts"), "account_id")


def similar_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of person addresses that differ by one character, as one of them may be a typing error."""
    people = email_groups(load(spark, folder, "accounts")).where("dedup_address IS NOT NULL") \
        .groupBy("dedup_address").agg(F.count(F.lit(1)).alias("accounts"), F.min("keeper_id").alias("keeper_id"))
    first, second = people.toDF("first", "accounts", "keeper_id"), people.toDF("second", "similar_accounts", "similar_keeper_id")
    return one_edit_pairs(people, "dedup_address").join(first, "first").join(second, "second").select(
        F.col("first").alias("address"), F.col("second").alias("similar_address"), "accounts", "similar_accounts", "keeper_id", "similar_keeper_id")


def email_domain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, persons, tagged addresses and raw spellings per domain."""
    acc = load(spark, folder, "accounts").select("email")
    n = E.email_norm(F.col("email"))
    v = acc.select("email", n.alias("n")).filter(E.is_valid(F.col("n")))
    return v.groupBy(E.domain(F.col("n")).alias("domain")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct(E.dedup_address(F.col("n"))).alias("persons"),
        F.count_if(E.local_part(F.col("n")).contains("+")).alias("tagged"),
        F.count_distinct("email").alias("raw_variants"))


def account_ticket_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket with the account kept for its account's person address."""
    g = email_groups(load(spark, folder, "accounts")).select("account_id", "keeper_id")
    t = load(spark, folder, "tickets").select("ticket_id", "account_id")
    j = t.join(g, "account_id", "left")
    owner = F.coalesce(F.col("keeper_id"), F.col("account_id"))
    return j.select("ticket_id", "account_id", owner.alias("owner_id"),
                    (~owner.eqNullSafe(F.col("account_id"))).alias("moved"))


def extract_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every address in ticket bodies, lower-cased, in order of occurrence."""
    return EM.extract_emails(load(spark, folder, "tickets"), ["ticket_id"], "body")


def mask_in_text(spark: SparkSession, folder: str) -> DataFrame:
    """Account notes with addresses and long numbers masked, and counts."""
    acc = load(spark, folder, "accounts").select("account_id", "note")
    return MK.mask_in_text(acc, "note").select("account_id", "masked", "email_hits", "number_hits")


def masked_ticket_export(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with addresses and long numbers masked in subject and body."""
    t = load(spark, folder, "tickets")
    ms, es, ns = P.mask_text(F.col("subject"))
    mb, eb, nb = P.mask_text(F.col("body"))
    out = t.select("ticket_id", "account_id", "opened_at", "channel", ms.alias("subject"), mb.alias("body"),
                   (es + eb).cast("bigint").alias("email_hits"), (ns + nb).cast("bigint").alias("number_hits"))
    path = f"{run_dir(spark, 'masked_ticket_export')}/tickets"
    out.write.parquet(path)
    return spark.read.parquet(path)


def ticket_pii_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets per day and channel carrying addresses, long numbers or card-like groups."""
    t = load(spark, folder, "tickets")
    s, b = F.col("subject"), F.col("body")
    return t.groupBy(F.to_date("opened_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(P.has_email(s) | P.has_email(b)).alias("with_email"),
        F.count_if(P.has_number_run(s) | P.has_number_run(b)).alias("with_number"),
        F.count_if(P.has_card(s) | P.has_card(b)).alias("with_card"))


def personal_data_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns of the account tables that hold addresses or long numbers."""
    parts = []
    for name in ["accounts", "accounts_copy", "row_changes", "tickets"]:
        df = load(spark, folder, name)
        cols = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"f{i}"), F.count_if(P.has_email(F.col(c))).alias(f"e{i}"),
                     F.count_if(P.has_number_run(F.col(c))).alias(f"n{i}")]
        wide = df.select(*cols).agg(*aggs)
        parts.append(wide.select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"f{i}").alias("filled_values"),
            F.col(f"e{i}").alias("with_email"), F.col(f"n{i}").alias("with_number")) for i, c in enumerate(cols)]))))
    out = reduce(DataFrame.unionByName, parts)
    return out.filter((F.col("with_email") > 0) | (F.col("with_number") > 0))


def masked_accounts(acc: DataFrame, salt: str) -> DataFrame:
    """Accounts with personal data masked; joins on the e-mail key (a salted
    hash of the trimmed, lower-cased address) still work."""
    email_t = F.lower(F.btrim(F.col("email"), F.lit(" \t")))
    shaped = email_t.rlike(r"\A[^@]+@[^@]+\.[^@]+\z") & ~email_t.rlike(r"\A[^@]*@[^@]*\.\z") \
        & ~email_t.rlike(r"\A[^@]+@\.")
    masked_email = F.when(shaped, F.concat(F.substring(email_t, 1, 1), F.lit("***@"),
                                           F.substring_index(email_t, "@", -1)))
    name = F.regexp_replace(F.regexp_replace(F.col("full_name"), r"[\p{L}&&[^\p{Lu}]]", "x"), r"\p{Lu}", "X")
    phone = F.regexp_replace(F.col("phone"), r"[0-9](?=(?:[^0-9]*[0-9]){2})", "#")
    note, _, _ = P.mask_text(F.col("note"))
    return acc.select(
        "account_id", salted_key(F.col("login"), salt).alias("login"), name.alias("full_name"),
        masked_email.alias("email"), salted_key(email_t, salt).alias("email_key"), phone.alias("phone"),
        F.trunc("birth_date", "year").alias("birth_date"), "city", "balance", "status", "roles",
        "created_at", "updated_at", note.alias("note"))


def check_masked(df: DataFrame, cols: list[str]) -> None:
    """Stop when an address or a long number is still readable in ``cols``."""
    bad = df.filter(reduce(lambda a, b: a | b, [
        P.has_email(F.col(c)) | P.has_number_run(F.col(c)) for c in cols])).limit(1).count()
    if bad:
        raise ValueError(f"unmasked personal data left in {cols}")


def masked_account_export(spark: SparkSession, folder: str) -> DataFrame:
    """A masked copy of accounts, written and checked for readable addresses and numbers."""
    out = masked_accounts(load(spark, folder, "accounts"), mask_salt(spark))
    path = f"{run_dir(spark, 'masked_account_export')}/accounts"
    out.write.parquet(path)
    written = spark.read.parquet(path)
    check_masked(written, ["email", "phone", "note"])
    return written


def char_search(spark: SparkSession, folder: str) -> DataFrame:
    """Tabs, no-break spaces and zero-width spaces in ticket bodies, with positions."""
    t = load(spark, folder, "tickets").select("ticket_id", "body")
    return CH.find_chars(t, ["ticket_id"], "body", P.INVISIBLE_SPACE_CLASS)


def non_ascii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Characters outside printable ASCII in account names, cities and notes."""
    acc = load(spark, folder, "accounts")
    parts = [CH.find_chars(acc.select("account_id", F.col(c).alias("v")), ["account_id"], "v", r"[^\x20-\x7E]")
             .select("account_id", F.lit(c).alias("column_name"), "pos", "ch", "code")
             for c in ["full_name", "city", "note"]]
    return reduce(DataFrame.unionByName, parts)


def column_alphabet(spark: SparkSession, folder: str) -> DataFrame:
    """Every character of ticket bodies with its count and the tickets holding it."""
    return CH.column_alphabet(load(spark, folder, "tickets").select("body"), "body")


def definitions_alphabet_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """Characters of code object texts per server, with counts."""
    d = definitions(spark, folder)
    return CH.column_alphabet(d.select("server", "definition"), "definition", ["server"])


def char_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Carriage returns per code object text."""
    d = definitions(spark, folder).select("def_id", "definition")
    return CH.char_counts(d, ["def_id"], "definition", "\r")


EMAIL_CLEANUP_SQL = r"""
WITH n AS (SELECT account_id, created_at, lower(trim(email, E' \t\r\n')) AS email_norm FROM accounts),
v AS (SELECT *, coalesce(regexp_full_match(email_norm, '[^@\s]+@[^@\s]+\.[^@\s]+'), false) AS is_valid FROM n),
p AS (SELECT *, CASE WHEN is_valid THEN split_part(email_norm, '@', 1) END AS local_part,
             CASE WHEN is_valid THEN split_part(email_norm, '@', 2) END AS domain FROM v),
d AS (SELECT *, CASE WHEN is_valid THEN split_part(local_part, '+', 1) || '@' || domain END AS dedup_address FROM p)
SELECT account_id, email_norm, is_valid, local_part, domain, dedup_address,
       CASE WHEN dedup_address IS NULL THEN account_id
            ELSE first(account_id ORDER BY created_at, account_id) OVER (PARTITION BY dedup_address) END AS keeper_id,
       CAST(CASE WHEN dedup_address IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY dedup_address) END AS BIGINT) AS group_size
FROM d
"""

SIMILAR_ADDRESSES_SQL = f"""
WITH p AS (
  SELECT dedup_address AS a, count(*) AS n, min(keeper_id) AS k FROM ({EMAIL_CLEANUP_SQL})
  WHERE dedup_address IS NOT NULL GROUP BY dedup_address)
SELECT x.a AS address, y.a AS similar_address, x.n AS accounts, y.n AS similar_accounts, x.k AS keeper_id, y.k AS similar_keeper_id
FROM p x JOIN p y ON x.a < y.a AND levenshtein(x.a, y.a) = 1
"""

ACCOUNT_TICKET_MERGE_SQL = f"""
WITH g AS ({EMAIL_CLEANUP_SQL})
SELECT t.ticket_id, t.account_id, coalesce(g.keeper_id, t.account_id) AS owner_id,
       coalesce(g.keeper_id, t.account_id) IS DISTINCT FROM t.account_id AS moved
FROM tickets t LEFT JOIN g ON g.account_id = t.account_id
"""

EMAIL_DOMAIN_SUMMARY_SQL = f"""
WITH g AS ({EMAIL_CLEANUP_SQL})
SELECT g.domain, CAST(count(*) AS BIGINT) AS accounts, CAST(count(DISTINCT dedup_address) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE contains(local_part, '+')) AS BIGINT) AS tagged,
       CAST(count(DISTINCT a.email) AS BIGINT) AS raw_variants
FROM g JOIN accounts a USING (account_id) WHERE g.is_valid GROUP BY g.domain
"""

DEDUP_BY_EMAIL_SQL = f"""
WITH g AS ({EMAIL_CLEANUP_SQL})
SELECT a.*, g.dedup_address, g.group_size AS variants
FROM accounts a JOIN g USING (account_id)
WHERE g.dedup_address IS NULL OR a.account_id = g.keeper_id
"""

EXTRACT_EMAILS_SQL = r"""
SELECT ticket_id, CAST(pos - 1 AS INT) AS pos, lower(email) AS email
FROM (SELECT ticket_id, unnest(regexp_extract_all(body, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}')) AS email,
             generate_subscripts(regexp_extract_all(body, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}'), 1) AS pos
      FROM tickets)
"""

COLUMN_ALPHABET_SQL = """
WITH c AS (SELECT ticket_id, unnest(string_split(body, '')) AS ch FROM tickets WHERE body IS NOT NULL AND body <> '')
SELECT ch, CAST(unicode(ch) AS INT) AS code, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT ticket_id) AS BIGINT) AS rows
FROM c WHERE ch <> '' GROUP BY ch
"""

CHAR_COUNTS_SQL = """
SELECT def_id, CAST(length(definition) - length(replace(definition, chr(13), '')) AS BIGINT) AS n
FROM (SELECT DISTINCT def_id, definition FROM object_definitions) WHERE contains(definition, chr(13))
"""

CHAR_SEARCH_SQL = """
WITH c AS (SELECT ticket_id, unnest(string_split(body, '')) AS ch,
                  unnest(range(1, length(body) + 1)) AS pos FROM tickets WHERE body IS NOT NULL AND body <> '')
SELECT ticket_id, CAST(pos AS BIGINT) AS pos, ch, CAST(unicode(ch) AS INT) AS code FROM c
WHERE ch IN (chr(9), chr(160), chr(8203))
"""

TICKET_PII_COUNTS_SQL = r"""
WITH t AS (SELECT opened_at, channel, subject, body,
  regexp_replace(subject, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}', '[email]', 'g') AS s2,
  regexp_replace(body, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}', '[email]', 'g') AS b2 FROM tickets)
SELECT CAST(opened_at AS DATE) AS day, channel, CAST(count(*) AS BIGINT) AS tickets,
  CAST(count(*) FILTER (WHERE coalesce(regexp_matches(subject, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}'), false)
                          OR coalesce(regexp_matches(body, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}'), false)) AS BIGINT) AS with_email,
  CAST(count(*) FILTER (WHERE coalesce(regexp_matches(s2, '[0-9](?:[ ()-]*[0-9]){6,}'), false)
                          OR coalesce(regexp_matches(b2, '[0-9](?:[ ()-]*[0-9]){6,}'), false)) AS BIGINT) AS with_number,
  CAST(count(*) FILTER (WHERE coalesce(regexp_matches(subject, '(^|[^0-9])[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}([^0-9]|$)'), false)
                          OR coalesce(regexp_matches(body, '(^|[^0-9])[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}([^0-9]|$)'), false)) AS BIGINT) AS with_card
FROM t GROUP BY 1, 2
"""


def identity_links(spark: SparkSession, folder: str) -> DataFrame:
    """(account_id, group_key): each account with the person address and the
    phone number (7+ digits) it holds, and a key of its own so that accounts
    without either still form a group."""
    acc = load(spark, folder, "accounts")
    g = email_groups(acc).select("account_id", "dedup_address")
    by_mail = g.filter(F.col("dedup_address").isNotNull()).select(
        "account_id", F.concat(F.lit("e:"), "dedup_address").alias("group_key"))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    by_phone = acc.select("account_id", digits.alias("d")).filter(F.length("d") >= 7).select(
        "account_id", F.concat(F.lit("p:"), "d").alias("group_key"))
    self_links = acc.select("account_id",
                            F.concat(F.lit("a:"), F.col("account_id").cast("string")).alias("group_key"))
    return by_mail.unionByName(by_phone).unionByName(self_links)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of one person, linked through a shared address or phone
    number (7+ digits), directly or through other accounts."""
    from rowkeeper.operators.graph import connected_groups
    links = identity_links(spark, folder).select(F.col("account_id").alias("node"), "group_key")
    labels = connected_groups(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "label").select(F.col("node").alias("account_id"), F.col("label").alias("cluster_id"),
                                              "cluster_size")


# What leaves a shared copy of the accounts, column by column.
SHARING_RULES = {"login": "hash", "full_name": "chars", "email": "email", "phone": ("partial", 2, 2), "birth_date": "year",
                 "balance": ("noise", 10), "note": "null"}


def mask_by_rules(spark: SparkSession, folder: str, table: str = "accounts_copy", key: str = "account_id",
                  rules: dict | None = None) -> DataFrame:
    """A table masked by column rules (``SHARING_RULES`` if none are given), written for sharing."""
    masked = MK.mask_columns(load(spark, folder, table), rules or SHARING_RULES, mask_salt(spark), key)
    return spark.read.parquet(store.publish_version(masked, f"{run_dir(spark, 'mask_by_rules')}/{table}"))


def text_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """accounts without invisible characters and stray white space in its text columns.

    The cleaned table is published as a new version; each changed cell is
    written beside it with its key, column, old and new value.
    """
    acc = load(spark, folder, "accounts")
    texts = [f.name for f in acc.schema if f.dataType.simpleString() == "string"]
    clean = {c: F.btrim(F.regexp_replace(F.regexp_replace(c, "\u200b", ""), "[ \t\r\n\u00a0]+", " "), F.lit(" ")) for c in texts}
    changed = sum((F.coalesce(F.col(c) != v, F.lit(False)).cast("long") for c, v in clean.items()), F.lit(0).cast("long"))
    out = run_dir(spark, "text_cleanup")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), v.alias("new_value"))
                      for c, v in clean.items()])
    acc.select("account_id", F.inline(cells)).where("old_value != new_value").write.parquet(f"{out}/changed_cells")
    cleaned = acc.select(*[clean[c].alias(c) if c in clean else F.col(c) for c in acc.columns], changed.alias("changed_cells"))
    return spark.read.parquet(store.publish_version(cleaned, f"{out}/accounts"))
