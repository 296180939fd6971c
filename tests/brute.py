"""Brute-force statements of the spatial jobs, all pairs compared, for small test tables."""

from __future__ import annotations

import numpy as np

EARTH_RADIUS_M = 6371000.0


def haversine_matrix(lat_a, lon_a, lat_b, lon_b) -> np.ndarray:
    p1, p2 = np.radians(lat_a)[:, None], np.radians(lat_b)[None, :]
    dphi = p2 - p1
    dlam = np.radians(lon_b)[None, :] - np.radians(lon_a)[:, None]
    h = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlam / 2) ** 2
    return 2.0 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def neighbour_lists(lat, lon, eps: float, chunk: int = 2000) -> list[np.ndarray]:
    out = []
    for s in range(0, len(lat), chunk):
        d = haversine_matrix(lat[s:s + chunk], lon[s:s + chunk], lat, lon)
        out.extend(np.nonzero(row <= eps)[0] for row in d)
    return out


def dbscan(ids, lat, lon, eps: float, min_points: int) -> dict[int, int]:
    """report_id -> Cluster, following the definitions in ``roadlens.operators.dbscan``."""
    ids = np.asarray(ids, dtype=np.int64)
    nb = neighbour_lists(np.asarray(lat, float), np.asarray(lon, float), eps)
    core = np.array([len(n) >= min_points for n in nb])
    parent = list(range(len(ids)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in np.nonzero(core)[0]:
        for j in nb[i]:
            if core[j]:
                a, b = find(i), find(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp_min: dict[int, int] = {}
    for i in np.nonzero(core)[0]:
        r = find(i)
        comp_min[r] = min(comp_min.get(r, ids[i]), ids[i])
    zone = {}
    for i in range(len(ids)):
        if core[i]:
            zone[i] = comp_min[find(i)]
        else:
            cands = [comp_min[find(j)] for j in nb[i] if core[j]]
            if cands:
                zone[i] = min(cands)
    first: dict[int, int] = {}
    for i, z in zone.items():
        first[z] = min(first.get(z, ids[i]), ids[i])
    order = {z: k for k, z in enumerate(sorted(first, key=lambda z: first[z]))}
    return {int(ids[i]): (order[zone[i]] if i in zone else -1) for i in range(len(ids))}


def neighbour_counts(ids, lat, lon, eps: float) -> dict[int, int]:
    nb = neighbour_lists(np.asarray(lat, float), np.asarray(lon, float), eps)
    return {int(i): len(n) for i, n in zip(ids, nb)}
