"""Client identity resolution: clusters of client ids that denote one person.

All clients that share an SSN are linked to the smallest client id holding it, a star per number, and connected
components over the stars give the clusters. A number held by very many clients (a shared placeholder, say)
costs one row per client, not one per pair. Registrations with slips in their details are compared within small
blocks, and linked ones are merged into one record per person.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.jobs import table
from lakestage.layout import PLACEHOLDER_CLIENT_ID
from lakestage.operators.graph import connected_components
from lakestage.session import work_root


def clean_client_id(c: Column) -> Column:
    """Client id without outer spaces; null for a missing id or the catch-all placeholder."""
    t = F.trim(c)
    return F.when(t != PLACEHOLDER_CLIENT_ID, t)


def clean_ssn(c: Column) -> Column:
    """SSN digits without dashes when they form nine digits other than all zeros; else null."""
    digits = F.regexp_replace(c, "-", "")
    return F.when(digits.rlike(r"^[0-9]{9}\z") & (digits != "000000000"), digits)


def star_links(keyed: DataFrame, key: str = "key", node: str = "client_id") -> DataFrame:
    """Link every node holding a key to the smallest node holding it: ``src``, ``dst``."""
    pairs = keyed.select(key, node).where(F.col(key).isNotNull() & F.col(node).isNotNull()).distinct()
    hub = pairs.groupBy(key).agg(F.min(node).alias("dst"))
    return pairs.join(hub, key).where(F.col(node) != F.col("dst")).select(
        F.col(node).alias("src"), "dst"
    )


def ssn_clusters(records: DataFrame) -> DataFrame:
    """``client_id`` and ``cluster_id`` (smallest id in its cluster) for every distinct clean client id."""
    rows = records.select(
        clean_client_id(F.col("client_id")).alias("client_id"),
        clean_ssn(F.col("client_ssn")).alias("key"),
    )
    nodes = rows.where(F.col("client_id").isNotNull()).select(F.col("client_id").alias("node")).distinct()
    cc = connected_components(nodes, star_links(rows))
    return cc.select(F.col("node").alias("client_id"), F.col("component").alias("cluster_id"))


# Accented Latin letters and the plain letters they are built on.
_ACCENTED = [chr(c) for c in range(0xC0, 0x180) if len(unicodedata.normalize("NFD", chr(c))) > 1]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]

UNKNOWN_BIRTH_DATE = "1900-01-01"


def _filled(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def _plain(name: str) -> Column:
    """The text in lower case without accents and outer spaces; null if nothing is left."""
    return _filled(F.lower(F.trim(F.translate(name, "".join(_ACCENTED), "".join(_PLAIN)))))


def comparable(registry: DataFrame) -> DataFrame:
    """Registrations reduced to what identifies a person, with missing-value stand-ins as null.

    A number that many registrations share, such as a front desk's, stays: it only counts beside matching names.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    rows = registry.select(
        "client_id",
        _plain("first_name").alias("first"),
        _plain("last_name").alias("last"),
        F.when(F.col("birth_date") != F.lit(UNKNOWN_BIRTH_DATE).cast("date"), F.col("birth_date")).cast("string").alias("birth"),
        F.concat_ws("|", _plain("street_address"), F.substring("zip_code", 1, 3)).alias("street"),
        F.when(F.length(digits) >= 7, F.substring(digits, -10, 10)).alias("phone"),
    )
    return rows.withColumn("street", F.when(F.col("street").contains("|"), F.col("street")))


def _one_slip(a: Column, b: Column) -> Column:
    """Whether the texts are equal or differ by one letter lost, added or replaced, or by two letters swapped."""
    letters = lambda t: F.array_sort(F.split(t, ""))
    edits = F.levenshtein(a, b)
    return (edits <= 1) | ((edits == 2) & (F.length(a) == F.length(b)) & (letters(a) == letters(b)))


def _slip_forms(text: Column) -> Column:
    """The text, the text with each letter left out in turn, and its sorted letters; texts that are one slip apart share one of these."""
    without = lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text)))  # the whole text for 0
    letters = F.array_join(F.sort_array(F.split(text, "")), "")
    return F.array_distinct(F.concat(F.transform(F.sequence(F.lit(0), F.length(text)), without), F.array(letters)))


def _block_keys() -> Column:
    """Hashed keys of the blocks a registration is compared in. Any two that ``same_person`` accepts share one.

    They agree in the birth date and have first names at most one slip apart, or agree in address or phone
    and have full names at most one slip apart. A missing detail gives no key.
    """
    names = F.concat("first", F.lit(" "), "last")

    def keys(detail: str, name: Column) -> Column:
        found = F.transform(_slip_forms(name), lambda form: F.xxhash64(F.lit(detail), detail, form))
        return F.when(F.col(detail).isNotNull() & name.isNotNull(), found).otherwise(F.array().cast("array<bigint>"))

    return F.concat(keys("birth", F.col("first")), keys("street", names), keys("phone", names))


def same_person(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
    """Whether two registrations probably denote one person; null details never agree.

    Both names may hold one slip each. Beside them the birth date must agree, or differ by one slip or be unknown on one side
    while address or phone agree. Relatives and twins differ in their first names, so they don't match.
    """
    equal = lambda c: F.coalesce(a(c) == b(c), F.lit(False))
    close = lambda c: F.coalesce(_one_slip(a(c), b(c)), F.lit(False))
    contact = equal("street") | equal("phone")
    no_last = a("last").isNull() | b("last").isNull()
    no_birth = a("birth").isNull() | b("birth").isNull()
    names = close("first") & close("last")
    one_exact = equal("first") | equal("last")
    return (
        (names & equal("birth"))
        | (names & one_exact & contact & close("birth"))
        | (equal("first") & close("last") & contact & no_birth)
        | (equal("first") & no_last & contact & equal("birth"))
    )


LETTER_BITS = 24  # of a block code; the other 40 bits hash the block key, and the few keys that share a hash only cost a comparison


def _letters(name: str) -> Column:
    """Which letters the name holds, as bits; 0 if it is null. One slip changes two of them at most."""
    bits = F.expr(f"aggregate(split({name}, ''), 0L, (seen, letter) -> seen | shiftleft(1L, ascii(letter) % {LETTER_BITS}))")
    return F.coalesce(bits, F.lit(0))


def meetings(profiles: DataFrame, *, alike: bool = False) -> DataFrame:
    """Pairs ``client_id`` and ``other_id`` (the smaller) of profiles that share a block, each once.

    A profile has dozens of block keys, so only its id goes with each of them; its details are looked up for the pairs.
    Pairs with one birth date and first name grow with the square of the registrations. ``alike`` leaves out those whose last
    names are known and differ in more letters than one slip changes. These letters are part of a key's code, so they take no room.
    """
    letters_of = (1 << LETTER_BITS) - 1
    code = F.col("key").bitwiseAND(F.lit(~letters_of)).bitwiseOR(F.col("letters"))
    keyed = profiles.select("id", _letters("last").alias("letters"), F.explode(_block_keys()).alias("key"))
    blocked = keyed.select("id", code.alias("code"))
    block = lambda side: F.shiftright(f"{side}.code", LETTER_BITS)
    letters = lambda side: F.col(f"{side}.code").bitwiseAND(F.lit(letters_of))
    close = (letters("a") == 0) | (letters("b") == 0) | (F.bit_count(letters("a").bitwiseXOR(letters("b"))) <= 2)
    together = (block("a") == block("b")) & (F.col("a.id") > F.col("b.id"))
    others = blocked.alias("b").hint("merge")  # Spark takes the keys for as few as the profiles and would broadcast them
    met = blocked.alias("a").join(others, together & close if alike else together)
    return met.select(F.col("a.id").alias("client_id"), F.col("b.id").alias("other_id")).distinct()


def near_duplicates(registry: DataFrame) -> DataFrame:
    """Links ``client_id`` and ``other_id`` (the smaller) between registrations that probably denote one person.

    Registrations with equal details are one profile, linked to its smallest id; only distinct profiles
    are compared, within blocks of shared details. So many copies of one person cost one link each.
    """
    work_root(registry.sparkSession)
    details = ["first", "last", "birth", "street", "phone"]
    people = comparable(registry).checkpoint()
    # A row alone with its details stays alone: without a name and a birth date or contact, equal details prove nothing.
    telling = F.col("first").isNotNull() & (
        (F.col("last").isNotNull() & F.coalesce("birth", "street", "phone").isNotNull())
        | (F.col("birth").isNotNull() & F.coalesce("street", "phone").isNotNull())
    )
    telling_people = people.where(telling)
    profiles = telling_people.groupBy(*details).agg(F.min("client_id").alias("id")).checkpoint()
    same = reduce(and_, [F.col(f"m.{d}").eqNullSafe(F.col(f"p.{d}")) for d in details])
    copies = (
        telling_people.alias("m").join(profiles.alias("p"), same).where("m.client_id > p.id").select("m.client_id", F.col("p.id").alias("other_id"))
    )
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    close = meetings(profiles, alike=True).join(profiles.alias("a"), F.col("client_id") == a("id")).join(profiles.alias("b"), F.col("other_id") == b("id"))
    close = close.where(same_person(a, b)).select("client_id", "other_id")
    return copies.union(close)


def near_duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of registered client ids that probably denote one person."""
    return near_duplicates(table(spark, tables_dir, "client_registry"))


def client_master(registry: DataFrame) -> DataFrame:
    """One row per person: ``person_id``, all ``client_ids`` and the latest filled details.

    Persons are chains of near-duplicate registrations. Every detail comes from the latest registration that
    fills it (the larger id, if two are equally late); the address is taken whole from one registration.
    """
    links = near_duplicates(registry).checkpoint()
    linked = links.select(F.col("client_id").alias("node")).union(links.select("other_id")).distinct()
    people = connected_components(linked, links, src="client_id", dst="other_id")
    rows = registry.join(people, F.col("client_id") == F.col("node"), "left")
    age = F.struct("registered_at", "client_id")
    latest = lambda value, filled: F.max_by(value, F.when(filled, age))
    text = lambda c: latest(c, _filled(F.col(c)).isNotNull()).alias(c)
    address = ["street_address", "city", "state", "zip_code"]
    merged = rows.groupBy(F.coalesce("component", "client_id").alias("person_id")).agg(
        F.array_sort(F.collect_set("client_id")).alias("client_ids"),
        text("first_name"),
        text("last_name"),
        latest("birth_date", F.col("birth_date") != F.lit(UNKNOWN_BIRTH_DATE).cast("date")).alias("birth_date"),
        text("phone"),
        latest(F.struct(*address), _filled(F.col("street_address")).isNotNull()).alias("address"),
    )
    return merged.select("person_id", "client_ids", "first_name", "last_name", "birth_date", "phone", *[f"address.{c}" for c in address])


def merge_client_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client master of all registrations."""
    return client_master(table(spark, tables_dir, "client_registry"))
