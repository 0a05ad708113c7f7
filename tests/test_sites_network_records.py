"""Sampling sites and variant networks against brute force; range outliers and occurrence records worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from benthica.operators import network, outliers, sites
from benthica.operators.groups import connected_groups

CHECKLIST = "usage_key long, name string, rank string, status string, accepted_key long"
NAMES = [(1, "Mola mola", "SPECIES", "ACCEPTED", None), (2, "Mola rotunda", "SPECIES", "SYNONYM", 1),
         (3, "Salpa maxima", "SPECIES", "ACCEPTED", None)]


def _lowest(links, ids):
    name = {i: i for i in ids}
    while True:
        lower = dict(name)
        for a, b in links:
            lower[a] = lower[b] = min(lower[a], lower[b])
        if lower == name:
            return name
        name = lower


def test_long_chains_and_stars_become_groups(spark):
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)] + [("s9", f"s{i}") for i in range(9)] + [("x", "x"), ("s1", "s9")]
    random.Random(1).shuffle(links)
    got = {r.id: r.group for r in connected_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    linked = {i for link in links for i in link if i != "x"}  # a link to itself connects nothing
    assert got == _lowest([link for link in links if "x" not in link], linked)


def _km(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def _sites_by_brute_force(rows, km, least):
    taken = {}
    for sample, lat, lon in rows:
        if lat is not None and lon is not None:
            taken.setdefault((lat, lon), set()).add(sample)
    near = {p: [q for q in taken if _km(p, q) <= km] for p in taken}
    dense = {p for p in taken if len(set().union(*(taken[q] for q in near[p]))) >= least}
    name = _lowest([(p, q) for p in dense for q in near[p] if q in dense], dense)
    site = {p: name[p] if p in dense else name[min((_km(p, q), q) for q in near[p] if q in dense)[1]]
            if any(q in dense for q in near[p]) else (None, None) for p in taken}
    return sorted((*p, len(taken[p]), p in dense, *site[p]) for p in taken)


@pytest.mark.parametrize("seed", [1, 2])
def test_sites_equal_brute_force_also_at_the_pole_and_the_180th_meridian(spark, seed):
    rng = random.Random(seed)
    centres = [(0.0, 180.0, 0.6), (89.9, 0.0, 90.0), (-60.0, 20.0, 1.5), (35.0, -20.0, 0.05)]
    rows = []
    for n in range(420):
        lat, lon, width = centres[n % 4]
        lat, lon = lat + rng.gauss(0, 0.35 if n % 4 < 3 else 0.03), lon + rng.gauss(0, width)
        rows.append((f"s{n // 2 if n % 5 == 0 else n}", round(min(lat, 90.0), 3), round((lon + 180) % 360 - 180, 3)))
    rows += rows[:20] + [("s1", None, 3.0), ("alone", 10.0, 10.0), ("z", 0.0, 180.0), ("y", 0.0, -180.0)]
    got = sites.sampling_sites(spark.createDataFrame(rows, "sample_id string, latitude double, longitude double"))
    found = sorted(tuple(r) for r in got.collect())
    assert found == _sites_by_brute_force(rows, 25.0, 5)
    assert len({r[4:] for r in found}) > 4


def test_no_samples_no_sites(spark):
    assert sites.sampling_sites(spark.createDataFrame([], "sample_id string, latitude double, longitude double")).count() == 0


def _network_by_brute_force(rows, least):
    samples, variants = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    table = np.zeros((len(variants), len(samples)))
    for sample, variant, count in rows:
        table[variants.index(variant), samples.index(sample)] = count
    pairs = {}
    for i, j in itertools.combinations(range(len(variants)), 2):
        if table[i].std() and table[j].std():
            r = np.corrcoef(table[i], table[j])[0, 1]
            if r >= least:
                pairs[variants[i], variants[j]] = (round(r, 9), int(((table[i] > 0) & (table[j] > 0)).sum()))
    name = _lowest(pairs, variants)
    return {p: (*v, name[p[0]]) for p, v in pairs.items()}


@pytest.mark.parametrize("n_samples, negative", [(3, 0.5), (6, 0.4), (40, 0.0), (60, 0.1)])
def test_network_equals_brute_force(spark, n_samples, negative):
    rng = random.Random(n_samples)
    rows = [(f"s{s}", f"v{v:02}", int(rng.lognormvariate(2, 1.5)) * (-1 if rng.random() < negative else 1))
            for s in range(n_samples) for v in range(24) if rng.random() < (0.98 if v < 2 else 0.25)]
    rows += [(f"s{s}", "even", 7) for s in range(n_samples)]
    got = network.variant_network(spark.createDataFrame(rows, "sample_id string, asv_id string, abundance long"))
    found = {(r.asv_a, r.asv_b): (round(r.r, 9), r.shared_samples, r.group_id) for r in got.collect()}
    assert found == _network_by_brute_force(rows, 0.3) and found


def test_empty_counts_have_no_network(spark):
    assert network.variant_network(spark.createDataFrame([], "sample_id string, asv_id string, abundance long")).count() == 0


def test_values_outside_the_usual_range_of_a_species(spark):
    schema = "sample_id string, species string, latitude double, depth_m double, env_temperature double"
    depths = [float(d) for d in range(1, 21)] + [44.5, 80.0, 80.0]  # quartiles 6.5 and 17.5
    rows = [(f"m{i}", ("Mola mola", " MOLA rotunda")[i % 2], 5.0 if i else 6.0, d, None) for i, d in enumerate(depths)]
    rows += [(f"p{i}", "Salpa maxima", 1.0, 9999.0 if i == 1 else 1.0, 4.0) for i in range(19)] + [("q", None, 80.0, 1.0, 1.0), ("r", "No such", 1.0, 1.0, 1.0)]
    found = outliers.species_outliers(spark.createDataFrame(rows, schema), spark.createDataFrame(NAMES, CHECKLIST))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("m0", "mola mola", "latitude", 6.0, 5.0, 5.0),
        ("m21", "mola mola", "depth_m", 80.0, -26.5, 50.5), ("m22", "mola mola", "depth_m", 80.0, -26.5, 50.5)]
