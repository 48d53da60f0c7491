"""A plain-Python model of the submission rules, used to check the Spark jobs.

It reads the small test tables with pyarrow and applies every rule row by row,
written independently of the Spark code (a character loop for the CSV dialect,
Python's ``repr`` for doubles, ``hashlib`` for MD5).
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

BOM = "﻿"
INT_RE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_record(text: str):
    """Fields of one record under the service's dialect; None when a quote is left open."""
    if text == "":
        return []
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                c = text[j]
                if c == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(c)
                j += 1
            k = text.find(",", j)
            if k == -1:
                buf.append(text[j:])
                fields.append("".join(buf))
                return fields
            buf.append(text[j:k])
            fields.append("".join(buf))
            i = k + 1
        else:
            k = text.find(",", i)
            if k == -1:
                fields.append(text[i:])
                return fields
            fields.append(text[i:k])
            i = k + 1


def drop_cr(t: str) -> str:
    return t[:-1] if t.endswith("\r") else t


def drop_bom(t: str) -> str:
    return t[1:] if t.startswith(BOM) else t


def int_ok(s: str) -> bool:
    return bool(INT_RE.fullmatch(s)) and -(2**31) <= int(s) < 2**31


def double_ok(s: str) -> bool:
    return bool(DOUBLE_RE.fullmatch(s)) and math.isfinite(float(s))


def double_text(x: float) -> str:
    s = format(Decimal(repr(x)), "f")
    return s if "." in s else s + ".0"


def canonical(v: str, t: str):
    if v == "":
        return None
    if t == "int":
        return str(int(v))
    if t == "double":
        return double_text(float(v))
    return v


def row_hash(values) -> int:
    joined = "".join("N" if v is None else f"{len(v)}:{v}" for v in values)
    return int(hashlib.md5(joined.encode("utf-8")).hexdigest()[:15], 16)


def problem(fields, header, types):
    if fields is None or len(fields) != len(header):
        return "field_count", None
    if fields[0].strip(" ") == "":
        return "empty_id", header[0]
    for kind, ok in (("int", int_ok), ("double", double_ok)):
        for i, t in enumerate(types):
            if t == kind and fields[i] != "" and not ok(fields[i]):
                return f"bad_{kind}", header[i]
    return None, None


class Model:
    """Every rule of the service, applied to the tables of one data folder."""

    def __init__(self, data_dir: str):
        self.contests = {c["contest_id"]: c for c in read(data_dir, "contests")}
        self.teams = {t["team_id"]: t for t in read(data_dir, "teams")}
        self.uploads = {}
        self.n_logged = defaultdict(int)
        for u in read(data_dir, "uploads"):
            self.uploads[u["upload_id"]] = u
            self.n_logged[u["upload_id"]] += 1
        self.records = defaultdict(dict)
        self.n_stored = defaultdict(int)
        for r in read(data_dir, "upload_records"):
            self.records[r["upload_id"]][r["record_no"]] = r["text"]
            self.n_stored[r["upload_id"]] += 1
        self.samples = defaultdict(dict)
        for s in read(data_dir, "sample_ids"):
            self.samples[s["contest_id"]][s["record_id"]] = s["position"]

    def header_match(self, uid) -> bool | None:
        recs = self.records.get(uid)
        if not recs:
            return None
        first = recs[min(recs)]
        fields = drop_bom(drop_cr(first)).split(",")
        header = self.contests[self.uploads[uid]["contest_id"]]["header"]
        return [f.lower() for f in fields] == [h.lower() for h in header]

    def data_records(self, uid):
        """(record_no, raw text, fields) of the upload's data records."""
        recs = self.records.get(uid, {})
        if not recs:
            return []
        first = min(recs)
        skip_first = self.header_match(uid)
        out = []
        for no in sorted(recs):
            text = recs[no]
            clean = drop_cr(text)
            if no == first:
                clean = drop_bom(clean)
                if skip_first:
                    continue
            if clean == "":
                continue
            out.append((no, text, parse_record(clean)))
        return out

    def tags(self, uid):
        u = self.uploads[uid]
        team = self.teams.get(u["team_id"], {})
        name = team.get("team_name")
        if not u["submission_id"]:
            reason = "missing submission_id"
        elif not name:
            reason = "missing team_name"
        else:
            reason = None
        return {
            "upload_id": uid,
            "contest_id": u["contest_id"],
            "submission_id": u["submission_id"],
            "team_name": name,
            "memo": u["memo"],
            "ok": reason is None,
            "reason": reason,
        }

    def validation(self, uid):
        c = self.contests[self.uploads[uid]["contest_id"]]
        data = self.data_records(uid)
        bad = [r for r in data if problem(r[2], c["header"], c["column_types"])[0] is not None]
        hm = self.header_match(uid)
        if not self.tags(uid)["ok"]:
            reason = "missing_tags"
        elif hm is None:
            reason = "no_records"
        elif not hm:
            reason = "header"
        elif bad:
            reason = "bad_record"
        else:
            reason = None
        return {
            "upload_id": uid,
            "contest_id": c["contest_id"],
            "accepted": reason is None,
            "reason": reason,
            "n_data": len(data),
            "n_bad": len(bad) if hm else 0,
        }

    def receipt(self, uid):
        v = self.validation(uid)
        if not v["accepted"]:
            return None
        c = self.contests[v["contest_id"]]
        total = 0
        for _, _, fields in self.data_records(uid):
            total += row_hash([canonical(f, t) for f, t in zip(fields, c["column_types"])])
        t = self.tags(uid)
        return {
            "upload_id": uid,
            "contest_id": t["contest_id"],
            "submission_id": t["submission_id"],
            "team_name": t["team_name"],
            "memo": t["memo"],
            "n_rows": len(self.data_records(uid)),
            "checksum": str(total),
        }

    def all_receipts(self):
        return [r for r in (self.receipt(u) for u in self.uploads) if r is not None]

    def backlog(self):
        """Per submission key, the receipt of the latest accepted upload."""
        best = {}
        for r in self.all_receipts():
            u = self.uploads[r["upload_id"]]
            key = (u["contest_id"], u["team_id"], u["submission_id"])
            rank = (u["submitted_at"], u["upload_id"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
        out = []
        for (contest, team, sub), (_, r) in best.items():
            out.append(
                {
                    "contest_id": contest,
                    "team_id": team,
                    "submission_id": sub,
                    "upload_id": r["upload_id"],
                    "team_name": r["team_name"],
                    "memo": r["memo"],
                    "n_rows": r["n_rows"],
                    "checksum": r["checksum"],
                }
            )
        return out

    def bad_records(self):
        out = []
        for uid in self.uploads:
            c = self.contests[self.uploads[uid]["contest_id"]]
            for no, text, fields in self.data_records(uid):
                reason, column = problem(fields, c["header"], c["column_types"])
                if reason:
                    out.append(
                        {
                            "upload_id": uid,
                            "record_no": no,
                            "contest_id": c["contest_id"],
                            "reason": reason,
                            "column": column,
                            "text": text,
                        }
                    )
        return out

    def parse_records(self):
        out = []
        for uid, recs in self.records.items():
            first = min(recs)
            for no, text in recs.items():
                clean = drop_cr(text)
                if no == first:
                    clean = drop_bom(clean)
                fields = parse_record(clean)
                out.append({"upload_id": uid, "record_no": no, "fields": fields, "ok": fields is not None})
        return out

    def check_header(self):
        out = []
        for uid, u in self.uploads.items():
            recs = self.records.get(uid)
            if not recs:
                out.append({"upload_id": uid, "contest_id": u["contest_id"], "status": "no_records", "bom": None})
                continue
            t = drop_cr(recs[min(recs)])
            bom = t.startswith(BOM)
            f = drop_bom(t).split(",")
            h = self.contests[u["contest_id"]]["header"]
            low = [x.lower() for x in f]
            hl = [x.lower() for x in h]
            if f == h:
                s = "exact"
            elif low == hl:
                s = "case"
            elif sorted(low) == sorted(hl):
                s = "reordered"
            elif [x.strip(" ").lower() for x in f] == [x.strip(" ").lower() for x in h]:
                s = "padded"
            elif f[0] in self.samples[u["contest_id"]]:
                s = "missing"
            else:
                s = "other"
            out.append({"upload_id": uid, "contest_id": u["contest_id"], "status": s, "bom": bom})
        return out

    def ids(self, uid):
        """Non-empty first fields of the upload's data records, one per record."""
        return [f[0] for _, _, f in self.data_records(uid) if f and f[0] != ""]

    def coverage(self):
        out = []
        for uid, u in self.uploads.items():
            sample = self.samples[u["contest_id"]]
            counts = defaultdict(int)
            for i in self.ids(uid):
                counts[i] += 1
            present = sum(1 for i in counts if i in sample)
            out.append(
                {
                    "upload_id": uid,
                    "contest_id": u["contest_id"],
                    "n_expected": len(sample),
                    "n_present": present,
                    "n_missing": len(sample) - present,
                    "n_unknown": sum(1 for i in counts if i not in sample),
                    "n_repeated": sum(1 for c in counts.values() if c >= 2),
                }
            )
        return out

    def missing_ids(self):
        out = []
        for uid, u in self.uploads.items():
            have = set(self.ids(uid))
            for rid, pos in self.samples[u["contest_id"]].items():
                if rid not in have:
                    out.append({"upload_id": uid, "record_id": rid, "position": pos})
        return out

    def retry_pairs(self):
        chains = defaultdict(list)
        for uid, u in self.uploads.items():
            if u["submission_id"]:
                chains[(u["contest_id"], u["team_id"], u["submission_id"])].append((u["submitted_at"], uid))
        pairs = []
        for chain in chains.values():
            chain.sort()
            pairs += [(chain[i][1], chain[i - 1][1]) for i in range(1, len(chain))]
        return pairs

    def keyed(self, uid):
        rows = {}
        for no, text, f in self.data_records(uid):
            if f is None or f[0] in rows:
                continue
            rows[f[0]] = drop_cr(text)
        return rows

    def retry_diff(self):
        out = []
        for uid, prev in self.retry_pairs():
            cur, old = self.keyed(uid), self.keyed(prev)
            both = set(cur) & set(old)
            out.append(
                {
                    "upload_id": uid,
                    "previous_upload_id": prev,
                    "n_added": len(set(cur) - set(old)),
                    "n_removed": len(set(old) - set(cur)),
                    "n_changed": sum(1 for i in both if cur[i] != old[i]),
                    "n_same": sum(1 for i in both if cur[i] == old[i]),
                }
            )
        return out
