"""Fill-in-the-middle texts, exact copies and the filter audit against plain versions."""

import hashlib
import re
from itertools import permutations

import pytest

from tabsmith.llm import exact_copies as copies_module
from tabsmith.llm.exact_copies import exact_copies
from tabsmith.llm.filter_audit import audit_filters
from tabsmith.llm.middle_infill import infill_texts, restore_texts
from tabsmith.llm.queries import copied_documents, filter_interactions, infilled_documents

SCHEMA = "doc_id long, text string, lang string, form string, size int, rest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(texts, langs=("en",)):
    """Documents with columns that share names with those used inside the operators."""
    return [(k, t, langs[k % len(langs)], "x", 7, None) for k, t in enumerate(texts)]


def plain_infill(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_like_a_plain_version_and_back(spark):
    texts = ["", " ", "one", "  one\ttwo \n", "héllo wörld 🎈 – ça va", "a<P>b c", "<", "P> <P", "x" * 50, "  　",
             "word " * 60_000] + [f"<M {k} > m{k}  é\n" * (k % 7) + "end" for k in range(300)]
    docs = spark.createDataFrame([*rows_of(texts), (4, texts[4], None, None, None, None), (900, None, "x", "y", 1, "z")], SCHEMA)
    got = restore_texts(infill_texts(docs)).collect()
    assert len(got) == len(texts) + 2
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = "" if r["doc_id"] == 900 else texts[r["doc_id"]]
        assert tuple(r)[1:6] == plain_infill(r["doc_id"], text)
        assert r["restored"] == text
    odd = restore_texts(infill_texts(spark.createDataFrame([(None, "a b c", *[None] * 4)], SCHEMA))).collect()
    assert odd[0]["restored"] == "a b c"
    assert infill_texts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [copies_module.BROADCAST_BYTES, 0])
def test_exact_copies_like_a_plain_grouping(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(copies_module, "BROADCAST_BYTES", broadcast_bytes)
    long = "é" * 40_000
    texts = ["", "", "a", "A", "a ", "a", "x" * 64, "x" * 64, "x" * 65, "x" * 1088, "x" * 1088, "x" * 1089, long, long + "b",
             long + "c", long, "é", "é"] + ["same text"] * 200
    docs = [*rows_of(texts), (500, None, None, None, None, None), (3, "A", None, None, None, None),
            (None, "a", None, None, None, None), (None, "lonely", None, None, None, None), (None, "lonely", None, None, None, None)]
    got = exact_copies(spark.createDataFrame(docs, SCHEMA), other_cols=["size", "rest"]).collect()
    assert len(got) == len(docs)
    members = {}
    for d in docs:
        members.setdefault(d[1] or "", []).append(d[0])
    of_id = {d[0]: d[1] or "" for d in docs if d[0] is not None}
    for r in got:
        if r["doc_id"] is None:
            assert (r["keep_id"], r["group_size"], r["kept"]) in {(5, 3, False), (None, 2, True)}
            continue
        same = members[of_id[r["doc_id"]]]
        keep = max(k for k in same if k is not None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(same), r["doc_id"] == keep)
    assert {r["size"] for r in got} == {7, None}
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_audit(docs, labels):
    """Runs every order over the documents one by one."""
    def failures(doc):
        text = doc[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any(d[0] < doc[0] and (d[1] or "") == text for d in docs)}

    out, failed = {}, {d[0]: failures(d) for d in docs}
    for part in {d[2] or "" for d in docs}:
        mine = [d[0] for d in docs if (d[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [k for k in left if failed[k][f]]
                left = [k for k in left if not failed[k][f]]
                total[f] += len(gone)
                fails = [k for k in mine if failed[k][f]]
                out[part, order, step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(sum(failed[k].values()) == 1 for k in fails),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in gone), sum(labels.get(k, (0, 0))[1] == 1 for k in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_filter_audit_like_running_every_order(spark):
    varied = " ".join(f"w{k}" for k in range(250))
    texts = ["", "short", varied, varied, varied + " #", "ha " * 250, "HA " * 250, "HA | " * 20, varied.upper(), varied, "",
             " " + varied, varied + " 50%", " \n"] * 4
    docs = rows_of(texts, ("en", "fr", None, "en", "")) + [(900, None, "de", None, None, None)]
    labels = {k: (k % 2, (k // 2) % 2) for k in range(0, 50, 3)}
    label_rows = [(k, *v, "x") for k, v in labels.items()] + [(1, None, None, None)]
    got = audit_filters(spark.createDataFrame(docs, SCHEMA),
                        spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int, lang string")).collect()
    assert len(got) == 600 * 4
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in got} == plain_audit(docs, labels)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), none).count() == 0
    repeated = [(1, "a", "en", None, None, None)] * 2 + [(None, "a", "en", None, None, None)]
    last = audit_filters(spark.createDataFrame(repeated, SCHEMA), none).filter("filter_order = 'EABCD' and step = 1").first()
    assert (last["kept"], last["removed"]) == (1, 2)


def test_registered_jobs_return_their_columns(spark, small_dir):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    infilled = infilled_documents(spark, small_dir)
    assert infilled.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    for r in infilled.collect():
        assert r["output_sha256"] == sha(plain_infill(r["doc_id"], docs[r["doc_id"]])[4])
        assert r["restored_sha256"] == sha(docs[r["doc_id"]])
    copied = copied_documents(spark, small_dir)
    assert copied.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r["doc_id"]: r["text_sha256"] for r in copied.collect()} == {k: sha(t) for k, t in docs.items()}
    audit = filter_interactions(spark, small_dir)
    assert audit.columns[:3] == ["part", "filter_order", "step"] and audit.count() % 600 == 0
