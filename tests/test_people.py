"""People, journeys and conversion times against plain versions, over the given leads and patients and made-up ones."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from reachbook import jobs
from reachbook.operators import leads, people
from reachbook.plans import offline_conversions
from reachbook.plans.offline_conversions import export_offline_conversions
from reachbook.plans.storage import overwrite_partitions
from reachbook.config import RunConfig
from reachbook.sources.tables import AD_LEADS, PATIENT_INTAKES, Tables

AS_OF = dt.date(2026, 6, 29)


def known(row) -> list[tuple]:
    click = (row.click_id or "").strip()
    email = (row.email or "").strip().lower()
    phone = "".join(c for c in row.phone or "" if c in "0123456789")
    phone = phone[1:] if len(phone) == 11 and phone[0] == "1" else phone
    return [(0, click)] * bool(click) + [(1, email)] * ("@" in email) + [(2, phone)] * (len(phone) == 10 and len(set(phone)) > 1)


class Plain:
    """The given tables in plain Python, with the person of every record."""

    def __init__(self, spark, root):
        t = Tables(spark, root)
        self.leads = {r.lead_id: r for r in t.ad_leads.collect()}
        self.patients = {r.patient_id: r for r in t.patient_intakes.collect()}
        above: dict = {}

        def top(x):
            while above.setdefault(x, x) != x:
                x = above[x]
            return x

        self.records = [("lead", i, r) for i, r in self.leads.items()] + [("patient", i, r) for i, r in self.patients.items()]
        for kind, i, row in self.records:
            top((kind, i))
            for k in known(row):
                above[top(("id", *k))] = top((kind, i))
        self.person = defaultdict(lambda: {"lead": [], "patient": []})
        for kind, i, _ in self.records:
            self.person[top((kind, i))][kind].append(i)


@pytest.fixture(scope="module", params=["small", "odd"])
def plain(request, spark):
    root = request.getfixturevalue(request.param)
    return root, Plain(spark, root)


def test_people_equal_connected_records(spark, plain):
    root, tables = plain
    expected = {
        (kind, i, min(p["lead"], default=None), min(p["patient"], default=None), len(p["lead"]), len(p["patient"]))
        for p in tables.person.values() for kind in p for i in p[kind]
    }
    rows = [tuple(r) for r in jobs.resolve_people(spark, root).collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_conversion_curve_equals_a_plain_estimate(spark, plain):
    root, tables = plain
    clocks = defaultdict(list)
    for p in tables.person.values():
        start = min((d for d in (tables.leads[i].created_at.date() for i in p["lead"]) if d <= AS_OF), default=None)
        won = min((d for d in (tables.patients[i].intake_date for i in p["patient"]) if d <= AS_OF), default=None)
        if start and (won is None or won >= start):
            clocks[f"{start:%Y-%m}"].append((((won or AS_OF) - start).days, won is not None))
    expected = {}
    for cohort, ran in clocks.items():
        left = 1.0
        for day in sorted({d for d, won in ran if won}):
            risk, converted = sum(d >= day for d, _ in ran), sum(d == day and won for d, won in ran)
            left *= 1 - converted / risk
            expected[cohort, day] = (risk, converted, pytest.approx(1 - left))
    assert {(r.cohort, r.day): tuple(r)[2:] for r in jobs.lead_conversion_curve(spark, root).collect()} == expected


def test_credit_equals_a_plain_chain(spark, plain):
    root, tables = plain
    ads = sorted((r for r in tables.leads.values() if r.customer_id is not None and r.campaign_id is not None), key=lambda r: (r.created_at, r.lead_id))
    journeys = [
        ([(r.customer_id, r.campaign_id) for r in ads if r.created_at.date() <= p.intake_date and set(known(r)) & set(known(p))], "won")
        for p in tables.patients.values()
    ]
    for p in tables.person.values():
        if not p["patient"]:
            own = set(p["lead"])
            journeys.append(([(r.customer_id, r.campaign_id) for r in ads if r.lead_id in own], "lost"))
    journeys = [j for j in journeys if j[0]]
    moves = Counter((a, b) for steps, end in journeys for a, b in zip(["start", *steps], [*steps, end], strict=True))
    campaigns = sorted({c for steps, _ in journeys for c in steps})
    number = {c: i for i, c in enumerate(["start", *campaigns])}
    away = Counter()
    for (a, _), n in moves.items():
        away[a] += n

    def converted(without=None) -> float:
        q, wins = np.eye(len(number)), np.zeros(len(number))
        for (a, b), n in moves.items():
            if b == "won":
                wins[number[a]] += n / away[a]
            elif b not in ("lost", without):
                q[number[a], number[b]] -= n / away[a]
        return np.linalg.solve(q, wins)[0]

    effects = {c: 1 - converted(c) / converted() for c in campaigns}
    won = [set(steps) for steps, end in journeys if end == "won"]
    expected = {
        c: (sum(c in j for j in won), pytest.approx(e, abs=2e-9), pytest.approx(len(won) * e / sum(effects.values()), abs=1e-6))
        for c, e in effects.items()
    }
    rows = {(r.customer_id, r.campaign_id): tuple(r)[2:] for r in jobs.share_patient_credit(spark, root).collect()}
    assert rows == expected
    assert sum(r[2] for r in rows.values()) == pytest.approx(len(won))


def test_no_patients_give_no_credit(spark, small):
    t = Tables(spark, small)
    nobody = t.patient_intakes.limit(0)
    rows = people.share_patient_credit(t.ad_leads, nobody, people.resolve_people(t.ad_leads, nobody)).collect()
    assert rows and {tuple(r)[2:] for r in rows} == {(0, None, 0.0)}
    empty = t.ad_leads.limit(0)
    assert people.share_patient_credit(empty, nobody, people.resolve_people(empty, nobody)).count() == 0


def test_self_reports_and_market_audit(spark, plain):
    root, tables = plain
    matched = {r.patient_id: r for r in jobs.match_leads_to_patients(spark, root).collect()}
    counts = Counter()
    for i, p in tables.patients.items():
        lead = matched[i].lead_id is not None
        evidence = ("ad" if matched[i].campaign_id is not None else "other_lead") if lead else "none" if known(p) else "untracked"
        counts[f"{p.intake_date:%Y-%m}", p.market.strip().lower(), (p.referral_source or "").strip().lower() or "unknown", evidence] += 1
    found = jobs.self_report_check(spark, root).collect()
    assert {tuple(r)[:4]: r.patients for r in found} == counts
    for r in found:
        tracked = sum(n for k, n in counts.items() if k[:3] == tuple(r)[:3] and k[3] != "untracked")
        assert r.share == (None if r.evidence == "untracked" else pytest.approx(r.patients / tracked))

    came = defaultdict(Counter)
    for r in matched.values():
        came[r.customer_id, r.campaign_id][r.market] += 1
    for r in jobs.campaign_market_audit(spark, root).collect():
        own = came.get((r.customer_id, r.campaign_id), {}) if None not in (r.customer_id, r.campaign_id) else {}
        market = min(own, key=lambda m: (-own[m], m), default=None)
        verdict = "unknown" if not own else "agrees" if market == r.named_market else "unnamed" if r.named_market == "unclassified" else "differs"
        assert (r.patients, r.patient_market, r.verdict) == (sum(own.values()), market, verdict)


def test_campaigns_add_up_to_the_matched_patients(spark, small):
    rows = jobs.campaign_np_attribution(spark, small).collect()
    matched = jobs.match_leads_to_patients(spark, small).where("campaign_id is not null and customer_id is not null").count()
    assert matched and sum(r.new_patients for r in rows) == matched
    assert len({tuple(r)[:3] for r in rows}) == len(rows)
    # Estimates split each report's paid part.
    paid = {(r.month_label, r.market): r for r in jobs.load_outcome_reports(spark, small).collect()}
    split = defaultdict(float)
    for r in rows:
        if r.estimated_new_patients is not None:
            split[r.month, r.market] += r.estimated_new_patients
    assert split
    for key, total in split.items():
        assert total == pytest.approx(paid[key].new_patients_online * paid[key].paid_conversions / paid[key].total_leads)


def test_everybody_is_exported_once(spark, tmp_path):
    # Clicks and addresses are made up for the test.
    at = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)
    offered = [(i, at, "form", 7, 70 + i, click, f"p{i}@x.org", None) for i, click in enumerate((" Ab ", "cd", " ", None))]
    came = [(i, day, "ohio", None, None, f"p{i}@x.org", None) for i, day in enumerate((dt.date(2026, 6, 15), dt.date(2026, 6, 21), *[dt.date(2026, 6, 3)] * 2))]
    ads, patients = spark.createDataFrame(offered, AD_LEADS), spark.createDataFrame(came, PATIENT_INTAKES)
    out = str(tmp_path)

    def export(rows, day, **options):
        found = export_offline_conversions(ads, rows, out, RunConfig(as_of=dt.date(2026, 6, day)), **options).collect()
        return {r.patient_id: (r.export_date.day, r.click_id) for r in found}

    assert export(patients.where("patient_id <> 0"), 22) == {1: (22, "cd")}
    late = {1: (22, "cd"), 0: (29, "Ab")}
    assert export(patients, 22) == {1: (22, "cd")}
    assert export(patients, 29) == export(patients, 29) == late
    assert export(patients, 29, again_from=dt.date(2026, 6, 22)) == {0: (22, "Ab"), 1: (22, "cd")}
    assert set(spark.read.parquet(f"{out}/accounts").columns) == {"campaign_id", "click_id", "conversion_date", "value", "export_date", "customer_id"}
    assert {r.patient_id for r in spark.read.parquet(f"{out}/without_click").collect()} == {2, 3}
    assert leads.match_leads_to_patients(ads, patients).where("lead_id is null").isEmpty()


def test_campaigns_are_grouped_by_moves_between_them():
    a, b = np.array([5, 1, 2, 6]), np.array([4, 2, 3, 6])
    assert people._groups(a, b, 8).tolist() == [0, 1, 1, 1, 4, 4, 6, 7]


def test_accounts_are_written_by_all_cores(spark, small, tmp_path, monkeypatch):
    tasks = {}

    def write(df, path, by):
        tasks[path] = df.rdd.getNumPartitions()
        overwrite_partitions(df, path, by)

    monkeypatch.setattr(offline_conversions, "overwrite_partitions", write)
    t = Tables(spark, small)
    export_offline_conversions(t.ad_leads, t.patient_intakes, str(tmp_path))
    assert tasks[f"{tmp_path}/accounts"] >= spark.sparkContext.defaultParallelism
