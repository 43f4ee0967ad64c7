"""Tests for grouping emails by shared accounts and devices. All identifiers are synthetic."""

import random

from meterlake.operators.identity import resolve_linked_accounts
from tests.building import employee, event, make_df
from tests.comparing import assert_rows


def link(spark, observations: list[tuple], staff: tuple[str, ...] = ()):
    events = [
        event(user=email, **{"user.account_uuid": account})
        | {"resource": {"user.serial": device}}
        for email, account, device in observations
    ]
    return resolve_linked_accounts(
        make_df(spark, "raw_events", events),
        make_df(spark, "employees", map(employee, staff)),
    )


def test_ignores_blank_identifiers_and_never_matches_accounts_to_devices(spark):
    observations = [
        ("a", "", None),
        ("b", "", None),
        ("c", "x", ""),
        ("d", None, "x"),
        ("e", "x", None),
        ("", "x", "x"),
    ]
    assert_rows(
        link(spark, observations, staff=("e", "never seen")),
        [
            ("a", "a", 1, 0, False),
            ("b", "b", 1, 0, False),
            ("c", "c", 2, 1, False),
            ("d", "d", 1, 0, False),
            ("e", "c", 2, 1, True),
        ],
    )


def test_long_chain_and_shared_device_each_form_one_connected_component(spark):
    chain_emails = random.Random(4).sample([f"c{i:03d}" for i in range(200)], 200)
    observations = [
        (email, f"account{i // 2}", f"device{(i + 1) // 2}")
        for i, email in enumerate(chain_emails)
    ]
    kiosk_emails = [f"k{i:03d}" for i in range(500)]
    groups_df = link(
        spark, observations + [(email, None, "kiosk") for email in kiosk_emails]
    )
    expected = [(email, "c000", 200) for email in chain_emails] + [
        (email, "k000", 500) for email in kiosk_emails
    ]
    assert_rows(groups_df.select("user_email", "group_email", "group_size"), expected)
