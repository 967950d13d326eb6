"""Jobs over the accounts of all hosts together: uids in conflict, and one directory without any.

Each file of account lines is one host. An account is a line with a user name and a
whole number as uid, whatever else it holds; an account listed twice on a host counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.fields import field, split_fields, strict_int
from linecraft.operators.ranking import rank_distinct
from linecraft.plans.accounts import passwd_lines
from linecraft.plans.common import parsed_once
from linecraft.sources.workspace import materialize, new_run_dir

_ACCOUNTS_SQL = """
f AS (SELECT file AS host, string_split(line, ':') AS f FROM passwd_lines),
a AS (SELECT DISTINCT host, f[1] AS name, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS uid FROM f),
held AS (SELECT name, uid, count(*) AS n FROM a WHERE name <> '' AND uid IS NOT NULL GROUP BY ALL)
"""

CONFLICTING_UIDS_SQL = f"""
WITH {_ACCOUNTS_SQL}, several AS (SELECT uid, count(*) AS users FROM held GROUP BY uid HAVING count(*) > 1)
SELECT uid, name AS user, n AS hosts, users FROM held JOIN several USING (uid)
"""


def host_accounts(lines: DataFrame) -> DataFrame:
    """(host, user, uid) of every account, once."""
    fields = parsed_once(lines, split_fields("line", ":"), "f")
    return (fields.select(F.col("file").alias("host"), field("f", 0).alias("user"), strict_int(field("f", 2)).alias("uid"))
            .where("user <> '' and uid is not null").distinct())


def shared_uids(accounts: DataFrame) -> DataFrame:
    """(uid, user, hosts, users) of the uids that belong to several users, on one host or on different ones."""
    held = accounts.groupBy("uid", "user").agg(F.count("*").alias("hosts"))
    several = held.groupBy("uid").agg(F.count("*").alias("users")).where("users > 1")
    return held.join(several, "uid").select("uid", "user", "hosts", "users")


def conflicting_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uids under which different users own files, where storage that hosts share would mix them up."""
    return shared_uids(host_accounts(passwd_lines(spark, data_dir)))


CENTRAL_ACCOUNT_DIRECTORY_SQL = f"""
WITH {_ACCOUNTS_SQL}, wish AS (SELECT name, arg_min(uid, (-n, uid)) AS uid, max(n) AS n FROM held GROUP BY name),
k AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY n DESC, name) = 1 AS kept FROM wish),
h AS (SELECT name, count(DISTINCT host) AS hosts FROM a WHERE uid IS NOT NULL GROUP BY name)
SELECT name AS user, CASE WHEN kept THEN uid ELSE (SELECT max(uid)::BIGINT FROM held) + row_number() OVER (PARTITION BY kept ORDER BY name) END AS uid,
       kept, hosts FROM k JOIN h USING (name)
"""


def merged_directory(accounts: DataFrame) -> DataFrame:
    """(user, uid, kept, hosts): one row for each user, with a uid that no other user has.

    A user wishes for the uid they have on most hosts, the smallest if equal. Of several users with one wish
    the one who has it on most hosts gets it, the first by name if equal. The others get the numbers
    after the largest uid in use, in order of name.
    """
    held = accounts.groupBy("user", F.col("uid").cast("long").alias("uid")).agg(F.count("*").alias("n"))
    wishes = held.groupBy("user").agg(F.max(F.struct("n", (-F.col("uid")).alias("back"))).alias("wish")).select(
        "user", (-F.col("wish.back")).alias("uid"), "wish.n")
    winners = wishes.groupBy("uid").agg(F.min(F.struct((-F.col("n")).alias("rank"), "user"))["user"].alias("winner"))
    decided = wishes.join(winners, "uid").select("user", "uid", (F.col("user") == F.col("winner")).alias("kept"))
    largest = held.agg(F.max("uid")).first()[0] or 0
    places = rank_distinct(decided.where("not kept"), "user")
    hosts = accounts.select("user", "host").distinct().groupBy("user").agg(F.count("*").alias("hosts"))
    return decided.join(places, "user", "left").join(hosts, "user").select(
        "user", F.when(F.col("kept"), F.col("uid")).otherwise(F.col("rank") + 1 + largest).alias("uid"), "kept", "hosts")


def uid_changes(accounts: DataFrame, directory: DataFrame) -> DataFrame:
    """(host, user, old_uid, new_uid) of every account whose uid differs from the directory's."""
    new = directory.select("user", F.col("uid").alias("new_uid"))
    return accounts.withColumnRenamed("uid", "old_uid").join(new, "user").where("old_uid <> new_uid").select(
        "host", "user", "old_uid", "new_uid")


def central_account_directory(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge all hosts' accounts into the directory ``out/directory``; what changes on each host goes to ``out/changes``."""
    out = out or new_run_dir(spark, "account_directory")
    accounts = materialize(host_accounts(passwd_lines(spark, data_dir)), f"{out}/accounts")
    directory = materialize(merged_directory(accounts), f"{out}/directory")
    uid_changes(accounts, directory).write.mode("error").parquet(f"{out}/changes")
    return directory
