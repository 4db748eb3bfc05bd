"""Plain-Python reference implementations of the graph measures, for small graphs."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np


def components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        cid = min(members)
        for v in members:
            out[v] = (cid, len(members))
    return out


def scc(edges):
    adj = defaultdict(list)
    verts = set()
    for s, t in edges:
        verts.update((s, t))
        if s != t:
            adj[s].append(t)
    index, low, on, stack, comps = {}, {}, set(), [], []
    counter = [0]
    for root in verts:
        if root in index:
            continue
        work = [(root, 0)]
        while work:
            v, i = work.pop()
            if i == 0:
                index[v] = low[v] = counter[0]
                counter[0] += 1
                stack.append(v)
                on.add(v)
            recurse = False
            nbrs = adj[v]
            while i < len(nbrs):
                w = nbrs[i]
                i += 1
                if w not in index:
                    work.append((v, i))
                    work.append((w, 0))
                    recurse = True
                    break
                if w in on:
                    low[v] = min(low[v], index[w])
            if recurse:
                continue
            if low[v] == index[v]:
                comp = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    comp.append(w)
                    if w == v:
                        break
                comps.append(comp)
            if work:
                parent = work[-1][0]
                low[parent] = min(low[parent], low[v])
    out = {}
    for comp in comps:
        for v in comp:
            out[v] = (min(comp), len(comp))
    return out


def bfs(edges, seed):
    adj = defaultdict(list)
    for s, t in edges:
        adj[s].append(t)
    dist = {seed: 0}
    q = deque([seed])
    while q:
        v = q.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def pagerank(vertices, edges, d=0.85):
    ids = sorted(set(vertices))
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    outdeg = np.zeros(n)
    for s, _ in edges:
        outdeg[pos[s]] += 1
    src = np.array([pos[s] for s, _ in edges], dtype=np.int64)
    dst = np.array([pos[t] for _, t in edges], dtype=np.int64)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        contrib = np.zeros(n)
        np.add.at(contrib, dst, r[src] / outdeg[src])
        dangling = r[outdeg == 0].sum()
        nr = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(nr - r).max() < 1e-16:
            r = nr
            break
        r = nr
    return dict(zip(ids, r))


def hits(edges, rounds=20_000):
    ids = sorted({v for e in edges for v in e})
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    src = np.array([pos[s] for s, _ in edges], dtype=np.int64)
    dst = np.array([pos[t] for _, t in edges], dtype=np.int64)
    h = np.ones(n)
    a = np.zeros(n)
    for _ in range(rounds):
        a = np.zeros(n)
        np.add.at(a, dst, h[src])
        a /= a.sum()
        nh = np.zeros(n)
        np.add.at(nh, src, a[dst])
        nh /= nh.sum()
        if np.abs(nh - h).max() < 1e-17:
            h = nh
            break
        h = nh
    return {v: (h[i], a[i]) for v, i in pos.items()}


def core_numbers(pairs):
    adj = defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    deg = {v: len(n) for v, n in adj.items()}
    core = {}
    remaining = set(adj)
    k = 0
    while remaining:
        k = max(k, min(deg[v] for v in remaining))
        peel = [v for v in remaining if deg[v] <= k]
        while peel:
            v = peel.pop()
            if v not in remaining:
                continue
            remaining.discard(v)
            core[v] = k
            for w in adj[v]:
                if w in remaining:
                    deg[w] -= 1
                    if deg[w] <= k:
                        peel.append(w)
    return core


def triangles(pairs):
    adj = defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    count = defaultdict(int)
    for a in adj:
        for b in adj[a]:
            if b <= a:
                continue
            for c in adj[a] & adj[b]:
                if c > b:
                    for v in (a, b, c):
                        count[v] += 1
    return dict(count)


def redirect_closure(rpairs):
    dests = defaultdict(set)
    for s, t in rpairs:
        if s is not None:
            dests[s].add(t)
    out = {}
    for s in dests:
        path, seen, cur, steps = [], set(), s, 0
        while True:
            if cur not in dests:
                out[s] = (cur, steps, "ok")
                break
            if len(dests[cur]) > 1:
                out[s] = (None, None, "ambiguous")
                break
            if cur in seen:
                out[s] = (None, len(seen), "loop")
                break
            seen.add(cur)
            cur = next(iter(dests[cur]))
            steps += 1
    return out


def simple_cycles(rpairs):
    adj = defaultdict(set)
    for s, t in rpairs:
        if s is not None:
            adj[s].add(t)
    rows = set()
    for start in list(adj):
        stack = [(start, [start])]
        while stack:
            v, path = stack.pop()
            for w in adj.get(v, ()):
                if w == start:
                    for p in path:
                        rows.add((p, start, len(path)))
                elif w > start and w not in path:
                    stack.append((w, path + [w]))
    return rows
