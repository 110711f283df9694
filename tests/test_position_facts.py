"""Position facts against values read from the messages in plain Python."""

import json

from rigline.plans import feeds
from rigline.schemas import EBS_COUNTERS

THRESHOLDS = ["threshold_motion", "threshold_unmotion", "threshold_hdop"]
TPM_SETTINGS = ["nominal_pressure", "low_pressure_warning_thr", "low_pressure_alert_thr", "high_temperature_thr"]


def first_content(message, name):
    return ((message.get(name) or [{}])[0] or {}).get("content") or {}


def test_counters_and_thresholds_of_full_devices(spark, sf01):
    messages = {
        r.message_id: r.value for r in spark.read.parquet(f"{sf01}/broker_messages.parquet").filter("topic = 'positions'").collect()
    }
    seen = set()
    for r in feeds.position_facts(spark, sf01).filter("cause is not null").collect():
        message = json.loads(messages[r.message_id])["summaryDevice"]["jsonData"]
        diag, ebs, tpm = message["pyaload_diag"], first_content(message, "payload_ebs"), first_content(message, "payload_tpm")
        assert [r[c] for c in THRESHOLDS] == [diag["content"].get(c) for c in THRESHOLDS]
        assert (r.session_number, r.owner_id) == (diag["header"].get("session_number"), diag["header"].get("owner_id"))
        assert [r[f"{c}_counter"] for c in EBS_COUNTERS] == [ebs.get(f"{c}_counter") or 0 for c in EBS_COUNTERS]
        assert [r[f"tpm_{c}"] for c in TPM_SETTINGS] == [tpm.get(c) or None for c in TPM_SETTINGS]
        seen |= {c for c in EBS_COUNTERS if ebs.get(f"{c}_counter")} | {c for c in TPM_SETTINGS if tpm.get(c)}
    assert seen & set(EBS_COUNTERS)
    assert seen >= set(TPM_SETTINGS)
