"""Builders for test input rows. All people, messages and secrets are synthetic."""

import itertools

from tests.support import utc

_serial = itertools.count(1)


def make_segment(name: str, fields: dict[int, str]) -> str:
    """Build an HL7 segment from a mapping of field numbers to values."""
    return "|".join(
        [name, *(fields.get(number, "") for number in range(1, max(fields) + 1))]
    )


def pid(
    name: str = "RIVERA^SAM", address: str = "9 ELM RD^^SALEM^OR^97301", ids: str = ""
) -> str:
    return make_segment(
        "PID", {1: "1", 3: ids, 5: name, 7: "19850214", 8: "F", 11: address}
    )


def make_message(**overrides: object) -> dict:
    """Build an `adt_messages` row with optional column overrides."""
    serial = next(_serial)
    return {
        "object_key": f"east-bay/2023/9/1/{serial:06d}.json",
        "feed": "east-bay",
        "landed_at": utc("2023-09-01 12:00"),
        "patientid": "p1",
        "tenantid": "t1",
        "id": f"{serial:06d}",
        "pid": pid(),
        **overrides,
    }


def make_cost_page(
    response_id: int,
    run_timestamp: int,
    day: str,
    amounts: dict,
    account_id: str = "007",
) -> dict:
    """Build a single-period `cost_responses` row, using each service's amount for all metrics."""
    metrics = ("amortized_cost", "blended_cost", "unblended_cost")
    groups = [
        {
            "group_keys": [service, "Hours"],
            "metrics": dict.fromkeys(metrics, {"amount": amount}),
        }
        for service, amount in amounts.items()
    ]
    return {
        "response_id": response_id,
        "account_id": account_id,
        "run_timestamp": run_timestamp,
        "results_by_time": [
            {"time_period": {"start_date": day}, "cost_groups": groups}
        ],
    }
