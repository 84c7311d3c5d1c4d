"""Find customers that were entered under several keys.

Customers are not compared in pairs. Each gives marks that it shares with the
customers it matches: its e-mail address, and its name with one character left out.
Keys with a common mark are linked to the smallest of them, and the linked
groups are the persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.operators.components import smallest_reachable
from sievekit.operators.enrich import enrich


def consolidate(customers: DataFrame, staging: str) -> DataFrame:
    """One row per customer_id: person_id, the smallest key of the same person, and
    person_keys, how many keys that person has. ``staging`` is a new folder.

    Keys are one person if a row of each has the same e-mail address, or the same city
    and state and names at most one character apart, directly or through other
    keys. Case and outer blanks do not matter; NULL and blank values match nothing.
    Rows without a key are left out.
    """
    keyed = customers.where(F.col("customer_id").isNotNull())
    plain = keyed.select("customer_id", *[
        F.nullif(F.lower(F.trim(c)), F.lit("")).alias(c) for c in ("email", "name", "city", "state")])
    marks = _marks(plain)
    smallest = marks.where("owned").groupBy("mark").agg(F.min("customer_id").alias("b"))
    links = enrich(marks, smallest, key="mark", columns=("b",), prefix="").select(F.col("customer_id").alias("a"), "b")

    roots = smallest_reachable(links, staging).select(F.col("node").alias("customer_id"), "root")
    keys = enrich(keyed.select("customer_id").distinct(), roots, columns=("root",), prefix="")
    persons = keys.select("customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_keys"))
    return enrich(persons, sizes, key="person_id", columns=("person_keys",), prefix="")


def _marks(plain: DataFrame) -> DataFrame:
    """(mark, customer_id, owned). Two rows match if they share a mark that one of them owns.

    A name owns itself, and itself without its n-th character together with n: names that
    share the latter differ in that place alone. Without n it is not owned, so it
    links a name to the one that lacks a character, if there is such a name.
    """
    mails = plain.where("email IS NOT NULL").select(
        F.md5(F.concat(F.lit("email:"), "email")).alias("mark"), "customer_id", F.lit(True).alias("owned"))
    # One row per different name and place; its other keys are linked by the name itself.
    people = plain.where("name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL")
    names = people.groupBy("city", "state", "name").agg(F.min("customer_id").alias("customer_id"))

    def mark(place, text):
        return F.md5(F.to_json(F.struct("city", "state", place.alias("place"), text.alias("text"))))

    def without(n):
        return F.concat(F.col("name").substr(F.lit(1), n - 1), F.col("name").substr(n + 1, F.length("name")))

    whole = F.lit(0)
    places = F.sequence(F.lit(1), F.length("name"))
    shortened = names.withColumn("n", F.explode(places)).withColumn("rest", without(F.col("n")))
    return (
        mails.unionByName(people.select(mark(whole, F.col("name")).alias("mark"), "customer_id", F.lit(True).alias("owned")))
        .unionByName(shortened.select(mark(F.col("n"), F.col("rest")).alias("mark"), "customer_id", F.lit(True).alias("owned")))
        .unionByName(shortened.select(mark(whole, F.col("rest")).alias("mark"), "customer_id", F.lit(False).alias("owned")))
    )
