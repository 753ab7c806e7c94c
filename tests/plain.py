"""Plain Python versions of catalog queries, over tables as lists of dicts, one row and one step at a time."""

from __future__ import annotations

from collections import defaultdict, deque

VK = ("hub_id", "dataset_id", "version")
LEVELS = ["none", "reader", "writer", "admin"]


def rows(df):
    """All rows of a table as dicts."""
    return [r.asDict(recursive=True) for r in df.collect()]


def vk(row, prefix=""):
    return tuple(row[prefix + c] for c in VK)


def edges(dependencies):
    return {(vk(r, "parent_"), vk(r, "child_")) for r in dependencies}


def current_published(published):
    latest = {}
    for r in published:
        key = (r["hub_id"], r["dataset_id"])
        latest[key] = max(latest.get(key, (r["published_at"], r["version"])), (r["published_at"], r["version"]))
    return {(*key, version) for key, (_, version) in latest.items()}


def rebuild_plan(partitions, dependencies):
    parts = {r["id"]: r for r in partitions if r["deleted_at"] is None and None not in (*vk(r), r["start_time"], r["end_time"])
             and r["end_time"] > r["start_time"]}
    by_version = defaultdict(list)
    for r in parts.values():
        by_version[vk(r)].append(r)
    inputs = defaultdict(list)
    for parent, child in edges(dependencies):
        for b in by_version[child] if parent != child else ():
            inputs[b["id"]] += [a for a in by_version[parent]
                                if a["start_time"] < b["end_time"] and b["start_time"] < a["end_time"]]
    distance = {b: 1 for b, found in inputs.items() if any(a["created_at"] > parts[b]["created_at"] for a in found)}
    while True:
        new = {b: 1 + min(distance[a["id"]] for a in found if a["id"] in distance) for b, found in inputs.items()
               if b not in distance and any(a["id"] in distance for a in found)}
        if not new:
            break
        distance.update(new)
    return {(b, *vk(parts[b]), parts[b]["path"], d, max(a["created_at"] for a in inputs[b])) for b, d in distance.items()}


def access_history(users, members, roles):
    known = {u["id"] for u in users}
    grants = defaultdict(dict)
    for r in roles:
        if r["access_level"] in LEVELS:
            at = grants[r["team_id"], r["hub_id"]]
            at[r["created_at"]] = max(at.get(r["created_at"], ("", "")), (r["id"], r["access_level"]))
    periods = defaultdict(set)
    for m in members:
        if m["user_id"] in known and (m["deleted_at"] is None or m["deleted_at"] > m["created_at"]):
            for (team, hub), at in grants.items():
                times = sorted(at)
                for start, end in zip(times, [*times[1:], None]) if team == m["team_id"] else ():
                    end = min((t for t in (end, m["deleted_at"]) if t), default=None)
                    start_both = max(start, m["created_at"])
                    if end is None or end > start_both:
                        periods[m["user_id"], hub].add((start_both, end, LEVELS.index(at[start][1])))
    found = set()
    for key, own in periods.items():
        times = sorted({t for p in own for t in p[:2] if t})
        open_level = opened = None
        for t in times:
            level = max((p[2] for p in own if p[0] <= t and (p[1] is None or t < p[1])), default=None)
            if level != open_level:
                if open_level is not None:
                    found.add((*key, LEVELS[open_level], opened, t))
                open_level, opened = level, t
        if open_level is not None:
            found.add((*key, LEVELS[open_level], opened, None))
    return found


def inherited_pii(versions, dependencies):
    declared = defaultdict(bool)
    for r in versions:
        for c in r["columns"]:
            if c["name"] is not None:
                declared[vk(r), c["name"]] |= bool(c["has_pii"])
    children = defaultdict(set)
    for parent, child in edges(dependencies):
        children[parent].add(child)
    distance = {node: 0 for node, personal in declared.items() if personal}
    waiting = deque(distance)
    while waiting:
        version, name = node = waiting.popleft()
        for child in children[version]:
            if (child, name) in declared and (child, name) not in distance:
                distance[child, name] = distance[node] + 1
                waiting.append((child, name))
    return {(*version, name, d) for (version, name), d in distance.items() if d}


def lineage_of_published(published, dependencies, hubs, datasets):
    hub_names = {h["id"]: h["name"] for h in hubs}
    names = {(d["hub_id"], d["id"]): d["name"] for d in datasets if d["hub_id"] in hub_names}
    found, links = set(), edges(dependencies)
    for root in current_published(published):
        for direction, here, there in (("down", 0, 1), ("up", 1, 0)):
            seen, waiting = {root}, [root]
            while waiting:
                node = waiting.pop()
                for edge in links:
                    if edge[here] == node:
                        if all(end[:2] in names for end in edge):
                            found.add((*root, direction, *(x for end in edge for x in (
                                ":".join(map(str, end)), hub_names[end[0]], names[end[:2]], end[0] == root[0], end == root))))
                        if edge[there] not in seen:
                            seen.add(edge[there])
                            waiting.append(edge[there])
    return found


def upgrade_impact(dependencies, published, versions):
    declared = defaultdict(lambda: defaultdict(set))
    for r in versions:
        for c in r["columns"]:
            if c["name"] is not None:
                declared[vk(r)][c["name"]].add(c["type_id"])
        declared[vk(r)]
    current = {v[:2]: v[2] for v in current_published(published)}
    found = set()
    for parent, child in edges(dependencies):
        newest = current.get(parent[:2], parent[2])
        new = (*parent[:2], newest)
        if current.get(child[:2]) == child[2] and newest != parent[2] and parent in declared and new in declared:
            old, now = declared[parent], declared[new]
            found.add((*parent, *child, newest, tuple(sorted(set(old) - set(now))),
                       tuple(sorted(c for c in old if c in now and old[c] != now[c]))))
    return found


def _holds(path, file):
    return file.startswith(path.removesuffix("/") + "/")


def lake_storage_usage(listing, versions, partitions, published):
    roots, parts, current = defaultdict(set), defaultdict(set), current_published(published)
    for r in versions:
        roots[vk(r)].add(r["path"])
    for r in partitions:
        if r["path"] is not None:
            parts[vk(r)].add((r["path"], r["deleted_at"] is None))
    total = defaultdict(lambda: [0, 0])
    for file, size in {(r["path"], r["size_bytes"]) for r in listing if not r["is_dir"]}:
        owners = [v for v, paths in roots.items() if any(_holds(p, file) for p in paths)]
        for v in owners:
            live = {is_live for p, is_live in parts[v] if _holds(p, file)}
            n = total[(*v, "live" if True in live else "deleted" if live else "unregistered", v in current)]
            n[0], n[1] = n[0] + 1, n[1] + (size or 0)
        if not owners:
            n = total[None, None, None, "orphan", None]
            n[0], n[1] = n[0] + 1, n[1] + (size or 0)
    return {(*key, *n) for key, n in total.items()}


def _serial(requests, stored, order, keys, check):
    """Decide requests one after the other; keys: reason and columns; rows hold their keys until they are deleted."""
    held = [[(tuple(map(repr, (r[c] for c in columns))), r["deleted_at"]) for r in stored if all(r[c] is not None for c in columns)]
            for _, columns in keys]
    held = [defaultdict(list, {k: [u for x, u in h if x == k] for k, _ in h}) for h in held]
    found = {}
    for r in sorted(requests, key=order):
        reason = check(r)
        for i, (name, columns) in enumerate(keys):
            own = tuple(map(repr, (r[c] for c in columns)))
            if reason is None and any(u is None or u > r["created_at"] for u in held[i][own]):
                reason = name
        if reason is None:
            for i, (_, columns) in enumerate(keys):
                if all(r[c] is not None for c in columns):
                    held[i][tuple(map(repr, (r[c] for c in columns)))].append(r["deleted_at"])
        found[r["id"]] = reason
    return found


def change_batch(whole, stored, requests):
    """(table, request_key, accepted, reason, new_version) of every request; all arguments are dicts of tables."""
    teams, users, hubs = ({r["id"] for r in whole[t]} for t in ("teams", "users", "hubs"))
    versions, datasets = {vk(r) for r in whole["dataset_versions"]}, {(r["hub_id"], r["id"]) for r in whole["datasets"]}
    by_time = lambda r: (r["created_at"], r["id"])
    out = []

    def member(r):
        return "unknown_team" if r["team_id"] not in teams else "unknown_user" if r["user_id"] not in users else None

    def dataset(r):
        return "unknown_hub" if r["hub_id"] not in hubs else None if 2 <= len(r["name"]) <= 1027 else "invalid"

    def partition(r):
        if vk(r) not in versions:
            return "unknown_version"
        turned = r["start_time"] and r["end_time"] and r["end_time"] <= r["start_time"]
        return "invalid" if r["path"] is None or (r["row_count"] or 0) < 0 or turned else None

    for table, check, keys in (
            ("team_members", member, [("duplicate", ("team_id", "user_id"))]),
            ("datasets", dataset, [("taken", ("hub_id", "name"))]),
            ("dataset_partitions", partition, [("duplicate_path", (*VK, "path")), ("duplicate_values", (*VK, "partition_values"))])):
        unique = {r["id"]: r for r in requests[table]}.values()
        out += [(table, i, reason is None, reason, None)
                for i, reason in _serial(unique, stored[table], by_time, keys, check).items()]
    done = {vk(r) for r in stored["published_versions"]}
    for at, version, key in sorted({(r["published_at"], r["version"], vk(r)) for r in requests["published_versions"]}):
        reason = "unknown_version" if key not in versions else "already_published" if key in done else None
        done |= {key} if reason is None else set()
        out.append(("published_versions", ":".join(map(str, key)), reason is None, reason, None))
    top, parents = {}, defaultdict(set)
    for parent, child in edges(whole["dependencies"]):
        parents[child].add(parent)
    for r in stored["dataset_versions"]:
        top[vk(r)[:2]] = max(top.get(vk(r)[:2], r["version"]), r["version"])
    for r in sorted(requests["dataset_versions"], key=lambda r: (r["created_at"], r["version"], r["path"])):
        names, key = [c["name"] for c in r["columns"]], vk(r)
        reason = ("unknown_dataset" if key[:2] not in datasets else "unknown_backend" if r["backend_id"] not in (1, 2) else
                  "unknown_type" if any(c["type_id"] not in (1, 2, 3) for c in r["columns"]) else
                  "repeated_column" if len(set(names)) < len(names) else
                  "unknown_parent" if any(p == key or p not in versions for p in parents[key]) else None)
        if reason is None:
            top[key[:2]] = top.get(key[:2], 0) + 1
        out.append(("dataset_versions", ":".join(map(str, key)), reason is None, reason, None if reason else top[key[:2]]))
    return sorted(out, key=repr)


def build_stages(versions, dependencies):
    links = edges(dependencies)
    nodes = {vk(r) for r in versions} | {end for edge in links for end in edge}
    parents = defaultdict(set)
    for parent, child in links:
        parents[child].add(parent)
    found = set()
    stages = {}
    for node in nodes:
        above, waiting = set(), [node]
        while waiting:
            for parent in parents[waiting.pop()] - above:
                above.add(parent)
                waiting.append(parent)
        stages[node] = above
    cyclic = {n for n, above in stages.items() if n in above}

    def stage(node):
        return max((1 + stage(p) for p in parents[node]), default=0)

    for node, above in stages.items():
        state = "cyclic" if node in cyclic else "blocked" if above & cyclic else "ordered"
        found.add((*node, state, stage(node) if state == "ordered" else None))
    return found


def retired_versions(versions, datasets, published, dependencies, listing):
    stored, current = {vk(r) for r in versions}, current_published(published)
    live = {(d["hub_id"], d["id"]) for d in datasets if d["deleted_at"] is None}
    ever, lost = {vk(r) for r in published}, {v[:2] for v in current - stored}
    kept = {v for v in stored if v[:2] in live and (v in current or v not in ever or v[:2] in lost)}
    links = edges(dependencies)
    while True:
        more = {p for p, c in links if c in kept} - kept
        if not more:
            break
        kept |= more
    total = {v: [0, 0] for v in stored - kept}
    paths = {(vk(r), r["path"]) for r in versions}
    for file, size in {(r["path"], r["size_bytes"]) for r in listing if not r["is_dir"]}:
        owners = {v for v, path in paths if _holds(path, file)}
        for v in owners if not owners & kept else ():
            total[v][0], total[v][1] = total[v][0] + 1, total[v][1] + (size or 0)
    return {(*v, *n) for v, n in total.items()}


def current_status(reports):
    latest = {}
    for r in reports:
        if r["status"] in ("queued", "ok", "error", "unknown"):
            latest[r["partition_id"]] = max(latest.get(r["partition_id"], ()), (r["updated_at"], r["report_id"], r["status"]))
    return {i: r[2] for i, r in latest.items()}


def read_manifest(published, datasets, partitions, reports, listing):
    live = {(d["hub_id"], d["id"]) for d in datasets if d["deleted_at"] is None}
    current, status = {v for v in current_published(published) if v[:2] in live}, current_status(reports)
    best = {}
    listed = {(r["path"], r["size_bytes"]) for r in listing if not r["is_dir"]}
    for p in partitions:
        if vk(p) in current and p["deleted_at"] is None and p["path"] is not None:
            path = p["path"].removesuffix("/")
            for file, size in listed:
                if file.startswith(path + "/") and not any(n[:1] in ("_", ".") and n for n in file[len(path) + 1:].split("/")):
                    own = (len(path), p["created_at"], p["id"], tuple(p["partition_values"] or ()) if p["partition_values"] is not None else None)
                    best[vk(p), file, size] = max(best.get((vk(p), file, size), own), own, key=lambda x: x[:3])
    return {(*v, file, size, own[2], own[3], status.get(own[2], "unknown")) for (v, file, size), own in best.items()}


def version_outages(reports, partitions):
    parts = {p["id"]: p for p in partitions if None not in vk(p)}
    by_part, periods = defaultdict(set), defaultdict(list)
    for r in reports:
        if r["status"] in ("ok", "error") and r["partition_id"] in parts:
            by_part[r["partition_id"]].add((r["updated_at"], r["report_id"], r["status"]))
    for i, own in by_part.items():
        gone, since = parts[i]["deleted_at"], None
        for at, _, status in [*sorted(own), (None, 0, "end")]:
            if status == "error" and since is None:
                since = at
            elif status != "error" and since is not None:
                end = min((t for t in (at, gone) if t), default=None)
                if end is None or since < end:
                    periods[vk(parts[i])].append((since, end, i))
                since = None
    found = set()
    for version, own in periods.items():
        own.sort(key=lambda p: p[0])
        outages = []
        for start, end, i in own:
            if outages and (outages[-1][1] is None or start <= outages[-1][1]):
                last = outages[-1]
                last[1] = None if None in (last[1], end) else max(last[1], end)
                last[2].add(i)
            else:
                outages.append([start, end, {i}])
        found |= {(*version, start, end, len(ids)) for start, end, ids in outages}
    return found
