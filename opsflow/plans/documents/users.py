"""Seed test accounts and resolve manager chains across organisations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, explode, lit, sequence, when

from opsflow.functions.text import seeded_code
from opsflow.operators.filters import keep_values
from opsflow.operators.graphs import climb
from opsflow.operators.json_members import text
from opsflow.operators.json_objects import entries, build_json_object, quote_json_string
from opsflow.plans.documents.state import commit_upsert
from opsflow.sinks.store import Store
from opsflow.sources.documents import (
    DOCUMENT_COLUMNS,
    NAME,
    with_document_columns,
    collection,
    document_name,
)
from opsflow.storage import materialize

# Default field values for test accounts. The PIN is a placeholder that grants no access.
NEW_USER_DEFAULTS = {
    "deactivatedAt": "",
    "debug": False,
    "email": "",
    "employeePin": "bm8tcGlu",
    "externalId": "",
    "fcmTokens": [],
    "inviteCode": "",
    "language": "",
    "mdm": False,
    "mobilePhone": "+1",
    "passwordAdmin": False,
    "platform": "",
    "startDate": "",
    "timeZone": "",
}

# Maps the JSON fields that vary per test account to their source columns.
_PER_USER_FIELDS = {
    "companyName": "company_name",
    "employeeId": "employee_id",
    "firstName": "first_name",
    "fullName": "full_name",
    "jobTitle": "job_title",
    "lastName": "last_name",
    "location": "location",
    "manager": "manager",
    "managerId": "manager_id",
    "orgId": "org_id",
    "role": "role",
    "team": "team",
}
_MANAGER_NO = 0


def new_users(orgs: DataFrame, employees: int, seed: int) -> DataFrame:
    """Generate one manager (`member_no` 0) and `employees` direct reports for each `org_id`."""
    member_no = col("member_no")
    manager_no = lit(_MANAGER_NO)
    is_manager = member_no == manager_no

    def generate_code(salt: str, length: int, member_index: Column) -> Column:
        return seeded_code(
            length, seed, lit(salt), col("org_id"), member_index.alias("member_no")
        )

    def generate_names(member_index: Column) -> tuple[Column, Column]:
        return (
            concat(lit("QA_F_"), generate_code("first name", 8, member_index)),
            concat(lit("QA_L_"), generate_code("last name", 8, member_index)),
        )

    first_name, last_name = generate_names(member_no)
    user_cols = {
        "role": when(is_manager, "manager").otherwise("employee"),
        "job_title": when(is_manager, "Manager").otherwise("Employee"),
        "team": lit("QA"),
        "location": lit("California"),
        "user_id": generate_code("user", 20, member_no),
        "full_name": concat_ws(" ", first_name, last_name),
        "manager_id": when(is_manager, "").otherwise(
            generate_code("user", 20, manager_no)
        ),
        "manager": when(is_manager, "").otherwise(
            concat_ws(" ", *generate_names(manager_no))
        ),
        "first_name": first_name,
        "last_name": last_name,
        "employee_id": generate_code("employee", 6, member_no),
    }
    member_numbers = explode(sequence(manager_no, lit(employees))).alias("member_no")
    return orgs.select("org_id", member_numbers, "company_name").withColumns(user_cols)


def seed_users(
    documents: DataFrame,
    output: str,
    org_ids: Sequence[str] | None = None,
    employees: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add test accounts to `org_ids` (default: all orgs), commit and return the new accounts.

    Accounts are deterministic for a given seed, so use a different seed to add more to an org.
    """
    if employees < 0:
        raise ValueError("the number of employees cannot be negative")
    orgs = collection(documents, "orgs/{org_id}", company_name=text("name"))
    orgs = keep_values(orgs, col("org_id"), org_ids)
    if org_ids and (
        unknown := set(org_ids) - {org for (org,) in orgs.select("org_id").collect()}
    ):
        raise ValueError(f"unknown organisations: {', '.join(sorted(unknown))}")
    user_fields = {
        field: quote_json_string(column) for field, column in _PER_USER_FIELDS.items()
    }
    accounts = with_document_columns(
        new_users(orgs, employees, seed),
        document_name("users", col("user_id")),
        build_json_object(entries({**user_fields, **NEW_USER_DEFAULTS})),
    )
    with Store(documents.sparkSession, output).commit() as commit:
        new_accounts = commit.write(
            "new_users", accounts.drop("first_name", "last_name", "employee_id")
        )
        if not documents.join(new_accounts, NAME, "left_semi").isEmpty():
            raise ValueError(
                f"accounts of seed {seed} exist already; choose another seed"
            )
        commit_upsert(commit, documents, new_accounts)
    return new_accounts.drop(*DOCUMENT_COLUMNS)


def resolve_manager_chains(documents: DataFrame) -> DataFrame:
    """Return each user's top-level manager, depth and chain status (complete, broken or cycle)."""
    users = collection(documents, "users/{node}", parent=text("managerId"))
    users = materialize(
        users.selectExpr("node", "nullif(parent, '') AS parent"), "users"
    )
    parent_lookup = users.selectExpr("node AS root", "parent AS lost_manager").dropna()
    chains = climb(users).join(parent_lookup, "root", "left")
    return chains.selectExpr(
        "node AS user_id",
        """CASE WHEN root IS NULL THEN 'cycle' WHEN lost_manager IS NULL THEN 'complete'
                ELSE 'broken' END AS chain_status""",
        "root AS top_user_id",
        "int(depth) AS depth",
    )
