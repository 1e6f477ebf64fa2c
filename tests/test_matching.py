"""Tests for record linkage on synthetic customers with known ground-truth matches."""

import random
import string
from datetime import date, timedelta

import pytest

from guildmart.matching.jobs import learned_customer_linkage
from guildmart.sources.store import Store
from guildmart.tables import CUSTOMERS, SOURCE_CUSTOMERS
from tests.support.shop import MORNING
from tests.support.tables import write_tables

SHARED_IDS = range(200, 600)
SOURCE_ONLY_IDS = range(600, 800)
SOURCE_ID_OFFSET = 5000


def generate_person(rng):
    def generate_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    return {
        "customer_name": f"{rng.choice(['Ana', 'Bo', 'Юля'])} {generate_word()}",
        "customer_email": f"{generate_word()}@shop.example",
        "customer_address": f"{rng.randrange(300)} Mill Lane",
        "customer_birthday": date(1900, 1, 1)
        + timedelta(rng.choice([0, *rng.sample(range(40_000), 2)])),
    }


def perturb_person(person, rng):
    """Return a copy with an uppercased, space-prefixed email and one random field nulled or replaced."""
    field = rng.choice(list(person))
    perturbed = person | {"customer_email": f" {person['customer_email'].upper()}"}
    return perturbed | {field: rng.choice([None, generate_person(rng)[field]])}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    rng = random.Random(7)
    data_dir = tmp_path_factory.mktemp("linkage")
    people = [generate_person(rng) for _ in range(SOURCE_ONLY_IDS.stop)]
    source_rows = [
        perturb_person(people[n], rng) | {"customer_id": n + SOURCE_ID_OFFSET}
        for n in (*SHARED_IDS, *SOURCE_ONLY_IDS)
    ]
    tables = {
        CUSTOMERS: [
            people[n] | {"customer_id": n, "load_dttm": MORNING}
            for n in range(SHARED_IDS.stop)
        ],
        SOURCE_CUSTOMERS: [
            *source_rows,
            *source_rows[:20],
            people[0],
            {"customer_id": 1},
        ],
    }
    learned_customer_linkage(
        spark, write_tables(data_dir, tables), str(data_dir / "output")
    )
    return Store(spark, str(data_dir / "output"))


def test_matches_agree_with_ground_truth(published):
    matches = set(
        published.read("customer_links")
        .where("is_match")
        .select("source_id", "warehouse_id")
        .collect()
    )
    ground_truth = {
        (customer_id + SOURCE_ID_OFFSET, customer_id) for customer_id in SHARED_IDS
    }
    assert len(matches & ground_truth) >= 0.99 * max(len(matches), len(ground_truth))


def test_each_source_id_has_one_row_and_blank_record_is_unmatched(published):
    links = (
        published.read("customer_links")
        .select("source_id", "warehouse_id", "match_probability")
        .collect()
    )
    assert (
        len(links)
        == len({link.source_id for link in links})
        == len(SHARED_IDS) + len(SOURCE_ONLY_IDS) + 1
    )
    assert (1, None, 0.0) in links


def test_commonly_shared_birthday_has_lower_match_weight_than_email(published):
    weights = dict(
        published.read("match_weights")
        .where("level = 'equal'")
        .select("field", "weight")
        .collect()
    )
    assert 0 < weights["birthday"] < weights["email"]
