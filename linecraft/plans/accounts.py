"""Account-file jobs: typed loads of colon-separated account lines and shell counts.

An account line is ``user:passwd:uid:gid:userinfo:home:shell``, one file per
host. Read as a delimited table: a missing field is null, ``\\N`` is null,
extra fields are ignored, quotes are ordinary characters and an empty field
stays ``''``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.fields import field, split_fields, strict_int
from linecraft.operators.groups import count_by
from linecraft.sources.delimited import read_delimited
from linecraft.sources.lines import read_line_table
from linecraft.sources.tables import append_table, recreate_table, replace_table
from linecraft.sources.workspace import work_root

ACCOUNT_COLUMNS = [
    ("user", "string"), ("passwd", "string"), ("uid", "int"), ("gid", "int"),
    ("userinfo", "string"), ("home", "string"), ("shell", "string"),
]
ACCOUNTS_DDL = ("user STRING, passwd STRING, uid INT, gid INT, userinfo STRING, "
                "home STRING, shell STRING")
SHELL_COUNTS_DDL = "shell STRING, count BIGINT"

_FIELD_SQL = "CASE WHEN string_split(line, ':')[{i}] = '\\N' THEN NULL ELSE string_split(line, ':')[{i}] END"
_SHELL_SQL = _FIELD_SQL.format(i=7)


def passwd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``passwd_lines`` line table stored under ``data_dir``."""
    return read_line_table(spark, f"{data_dir}/passwd_lines.parquet")


def parse_accounts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed account rows, one per line, empty and short lines included."""
    return read_delimited(lines, ACCOUNT_COLUMNS, sep=":", keep=keep)


LOAD_ACCOUNTS_TABLE_SQL = """
SELECT {user} AS user, {passwd} AS passwd,
       CASE WHEN regexp_full_match({uid}, '-?[0-9]+') THEN TRY_CAST({uid} AS INTEGER) END AS uid,
       CASE WHEN regexp_full_match({gid}, '-?[0-9]+') THEN TRY_CAST({gid} AS INTEGER) END AS gid,
       {userinfo} AS userinfo, {home} AS home, {shell} AS shell
FROM passwd_lines
""".format(**{name: _FIELD_SQL.format(i=i + 1) for i, (name, _) in enumerate(ACCOUNT_COLUMNS)})


def load_accounts_table(spark: SparkSession, data_dir: str, table: str = "accounts",
                        root: str | None = None) -> DataFrame:
    """Append the typed account lines to the accounts table; return the rows loaded.

    The table keeps every earlier load.
    """
    root = root or f"{work_root(spark)}/tables"
    rows = parse_accounts(passwd_lines(spark, data_dir))
    append_table(rows, table, ACCOUNTS_DDL, root)
    return rows


SHELL_USER_COUNTS_SQL = f"SELECT {_SHELL_SQL} AS shell, count(*) AS count FROM passwd_lines GROUP BY 1"


def shell_user_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                      accounts: str = "accounts_load", counts: str = "shell_counts") -> DataFrame:
    """Recreate the accounts table, load the lines, and rebuild the shell-count table from it.

    '' and null shells are separate groups; case and trailing blanks matter.
    """
    root = root or f"{work_root(spark)}/tables"
    recreate_table(accounts, ACCOUNTS_DDL, root, spark)
    table = append_table(parse_accounts(passwd_lines(spark, data_dir)), accounts, ACCOUNTS_DDL, root)
    return replace_table(count_by(table, ["shell"]), counts, SHELL_COUNTS_DDL, root)


ACCOUNTS_REJECTS_SQL = """
SELECT file, line_no, line FROM passwd_lines
WHERE line <> '' AND (len(string_split(line, ':')) < 7
   OR NOT coalesce(regexp_full_match(string_split(line, ':')[3], '-?[0-9]+')
                   AND TRY_CAST(string_split(line, ':')[3] AS INTEGER) IS NOT NULL, false)
   OR NOT coalesce(regexp_full_match(string_split(line, ':')[4], '-?[0-9]+')
                   AND TRY_CAST(string_split(line, ':')[4] AS INTEGER) IS NOT NULL, false))
"""


def accounts_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty account lines without seven fields or without numeric uid and gid."""
    lines = passwd_lines(spark, data_dir)
    f = split_fields("line", ":")
    bad = (F.size(f) < 7) | strict_int(field(f, 2)).isNull() | strict_int(field(f, 3)).isNull()
    return lines.where((F.col("line") != "") & bad).select("file", "line_no", "line")


SHELL_COUNTS_BY_HOST_SQL = f"SELECT file, {_SHELL_SQL} AS shell, count(*) AS count FROM passwd_lines GROUP BY 1, 2"


def shell_counts_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per shell within each account file (one file per host)."""
    rows = parse_accounts(passwd_lines(spark, data_dir), keep=("file",))
    return count_by(rows, ["file", "shell"])
