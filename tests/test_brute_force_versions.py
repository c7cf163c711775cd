"""Compare the iterative jobs, which have no SQL equivalent, with brute-force Python versions."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, count
from statistics import median

import pyarrow.parquet as pq
import pytest

from tellsign.operators.graphs import connected_components
from tellsign.plans.catalog import JOBS
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    get_sample_data_dir,
    write_tables,
)


def components(nodes, edges) -> list[set]:
    groups = {node: {node} for node in nodes}
    for source, target in edges:
        if groups[source] is not groups[target]:
            merged = groups[source] | groups[target]
            groups.update(dict.fromkeys(merged, merged))
    return list({id(group): group for group in groups.values()}.values())


def great_circle_km(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(
            min(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2, 1)
        )
    )


def expected_places(logins: list[dict]) -> list[tuple]:
    visits_by_user = defaultdict(lambda: defaultdict(list))
    for row in logins:
        user, point = row["user_id"], (row["latitude"], row["longitude"])
        is_eligible = row["login_status"] == "Success" and None not in (user, *point)
        if is_eligible and abs(point[0]) <= 90 and abs(point[1]) <= 180:
            visits_by_user[user][point].append(row["row_id"])
    rows = []
    for user, ids_by_point in visits_by_user.items():
        nearby_pairs = [
            pair
            for pair in combinations(ids_by_point, 2)
            if great_circle_km(*pair) <= 50
        ]
        clusters = [
            [i for point in group for i in ids_by_point[point]]
            for group in components(ids_by_point, nearby_pairs)
        ]
        home_cluster, total = min(clusters, key=lambda ids: (-len(ids), min(ids))), sum(
            map(len, clusters)
        )
        rows += [
            (user, min(ids), len(ids), len(ids) / total, ids is home_cluster)
            for ids in clusters
        ]
    return rows


def expected_spread(logins: list[dict]) -> list[tuple]:
    logins_with_ip = [row for row in logins if row["ip_address"] is not None]
    failures_by_ip = Counter(
        row["ip_address"] for row in logins_with_ip if row["login_status"] == "Failed"
    )
    user_ips = defaultdict(set)
    for row in logins_with_ip:
        if row["login_status"] == "Success" and row["user_id"] is not None:
            user_ips[row["user_id"]].add(row["ip_address"])
    neighbours = {
        user: {other for other in user_ips if user_ips[other] & user_ips[user]}
        for user in user_ips
    }
    nearest_seed = {}
    for seed in [
        user
        for user in user_ips
        if any(failures_by_ip[ip] > 15 for ip in user_ips[user])
    ]:
        visited, frontier, hops = set(), {seed}, 0
        while frontier:
            nearest_seed.update(
                {
                    user: min(nearest_seed.get(user, (hops, seed)), (hops, seed))
                    for user in frontier
                }
            )
            visited |= frontier
            frontier, hops = (
                set().union(*(neighbours[user] for user in frontier)) - visited,
                hops + 1,
            )
    return [(user, hops, seed) for user, (hops, seed) in nearest_seed.items()]


def expected_depoisoning(accesses: list[dict]) -> list[tuple]:
    sizes_by_employee = defaultdict(list)
    for row in accesses:
        employee, size = row["employee_id"], row["bytes_transferred"]
        if row["action"] in ("Download", "Export") and None not in (employee, size):
            sizes_by_employee[employee].append(size)
    rows = []
    for employee, all_sizes in sizes_by_employee.items():
        retained = all_sizes
        for passes in count():
            median_size = float(median(retained))
            mad = median(abs(size - median_size) for size in retained) or 1e9
            inliers = [
                size
                for size in retained
                if size <= 1e8 or 0.6745 * (size - median_size) / mad <= 3.5
            ]
            if inliers == retained:
                break
            retained = inliers
        removed_totals = len(all_sizes) - len(retained), sum(all_sizes) - sum(retained)
        rows.append(
            (employee, passes, len(retained), *removed_totals, median_size, mad)
        )
    return rows


def tricky_places() -> list[dict]:
    """Build dense clusters about 50 km apart, a path across the antimeridian, and polar points."""
    rng, km_per_degree = random.Random(5), 111.195
    points = [
        ("road", 0.0, (170 + step * 49.9 / km_per_degree + 180) % 360 - 180)
        for step in range(60)
    ]
    points += [
        ("pole", 89.8 + 0.1 * rng.randrange(3), rng.uniform(-180, 180))
        for _ in range(30)
    ]
    points += [("scatter", rng.uniform(40, 44), rng.uniform(0, 6)) for _ in range(120)]
    for margin in (-0.5, -0.01, -1e-5, 1e-5, 0.01, 0.5):
        far_edge_lat = 20 + (50 + margin) / km_per_degree
        points += [
            (f"crowds{margin}", 20.0, 30.0),
            (f"crowds{margin}", far_edge_lat, 30.0),
        ]
        for _ in range(60):
            lat_offset, lon = rng.uniform(0.02, 0.2), 30 + rng.uniform(-0.2, 0.2)
            points.append(
                (
                    f"crowds{margin}",
                    rng.choice([20 - lat_offset, far_edge_lat + lat_offset]),
                    lon,
                )
            )
    rng.shuffle(points)
    return [
        {
            "row_id": i,
            "user_id": user,
            "latitude": lat,
            "longitude": lon,
            "login_status": "Success",
        }
        for i, (user, lat, lon) in enumerate(points)
    ]


def chain_between_two_seeds() -> list[dict]:
    """Build a chain of eleven users whose middle user is equidistant from the seeds at its ends."""
    chain_logins = [
        (f"U{20 - position}", f"ip{position + offset}", "Success")
        for position in range(11)
        for offset in (0, 1)
    ]
    rows = [
        *chain_logins,
        *[(None, "ip0", "Failed"), (None, "ip11", "Failed")] * 16,
        ("apart", "ip99", "Success"),
    ]
    return [
        {"row_id": i, "user_id": user, "ip_address": address, "login_status": status}
        for i, (user, address, status) in enumerate(rows)
    ]


def layered_leaks() -> list[dict]:
    """Build transfers with geometrically growing sizes, so that each pass exposes new outliers."""
    sizes = [int(1e7 * 1.6**step) for step in range(24)]
    return [
        {"employee_id": "E", "action": "Export", "bytes_transferred": size}
        for size in sizes
    ]


def expected_cores(logins: list[dict]) -> list[tuple]:
    """Compute the k-core decomposition by repeatedly removing a node of minimum degree."""
    statuses_by_pair = defaultdict(set)
    neighbours = defaultdict(set)
    for login in logins:
        statuses_by_pair[login["ip_address"], login["user_id"]].add(
            login["login_status"]
        )
    for (address, user), statuses in statuses_by_pair.items():
        if (
            None not in (address, user)
            and "Failed" in statuses
            and "Success" not in statuses
        ):
            neighbours["ip", address].add(("user", user))
            neighbours["user", user].add(("ip", address))
    degrees = {node: len(adjacent) for node, adjacent in neighbours.items()}
    core = 0
    rows = []
    while neighbours:
        node = min(neighbours, key=lambda candidate: len(neighbours[candidate]))
        core = max(core, len(neighbours[node]))
        rows.append((*node, degrees[node], core))
        for neighbour in neighbours.pop(node):
            neighbours[neighbour].remove(node)
    return rows


def cores_with_long_chains() -> list[dict]:
    """Build synthetic failed logins forming a dense botnet with a long tail, a ring and a ladder."""

    def build_chain(prefix: str, length: int) -> list[tuple]:
        return [(f"{prefix}{n // 2}", f"{prefix}{(n + 1) // 2}") for n in range(length)]

    botnet = [(f"bot{i}", f"bot{j}") for i in range(9) for j in range(7)]
    rungs = [(f"left{n}", f"right{n}") for n in range(100)]
    ladder = [
        *build_chain("left", 199),
        *[edge[::-1] for edge in build_chain("right", 199) + rungs],
        *rungs,
    ]
    ring = [*build_chain("ring", 399), ("ring199", "ring0")]
    edges = [*botnet, ("bot0", "tail0"), *build_chain("tail", 800), *ring, *ladder]
    return [
        {"ip_address": ip, "user_id": user, "login_status": "Failed"}
        for ip, user in edges
    ]


# Job name -> (input table, brute-force implementation, builder of job-specific edge cases).
REFERENCE_IMPLEMENTATIONS = {
    "dense_attack_cores": ("auth_logs", expected_cores, cores_with_long_chains),
    "user_location_clusters": ("auth_logs", expected_places, tricky_places),
    "compromise_spread": ("auth_logs", expected_spread, chain_between_two_seeds),
    "depoisoned_baselines": ("access_logs", expected_depoisoning, layered_leaks),
}


@pytest.mark.parametrize(
    "case",
    [
        (job, dataset)
        for job in REFERENCE_IMPLEMENTATIONS
        for dataset in ("sample", "hostile", "tricky")
    ],
    ids="-".join,
)
def test_job_matches_reference_implementation(
    spark, large_spark, hostile_dir, tmp_path, side_by_side, case
):
    def check_against_reference(job_and_dataset: tuple[str, str]) -> None:
        job, dataset = job_and_dataset
        table, reference_impl, build_edge_cases = REFERENCE_IMPLEMENTATIONS[job]
        data_dir = {
            "sample": get_sample_data_dir("sf0.01"),
            "hostile": hostile_dir,
        }.get(dataset)
        data_dir = data_dir or write_tables(
            tmp_path / job, **{table: build_edge_cases()}
        )
        expected = reference_impl(
            pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        )
        assert expected
        assert_rows(
            JOBS[job](large_spark if dataset == "hostile" else spark, data_dir),
            expected,
        )

    side_by_side(check_against_reference, case)


def test_connected_components_handles_long_chain_star_cycle_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(2000)]
    star = [(5000, leaf) for leaf in range(5001, 6000)]
    edges = [
        *chain,
        *star,
        (7000, 7001),
        (7001, 7002),
        (7002, 7000),
        (7001, 7000),
        (8000, 8000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_df(spark, "source int, target int", edges))
    ):
        nodes_by_component[component].add(node)
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(nodes_by_component.values(), key=min) == sorted(expected, key=min)
