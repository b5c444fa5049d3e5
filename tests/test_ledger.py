import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tripstar.sources.ledger import BatchLedger, BatchState, format_micro_batch_id

UPLOADS = ["", "2025-01-06 08-00-00", "feed", "feed-7", "feed-00000000001"]
MICRO_BATCHES = [
    format_micro_batch_id(stream, number)
    for stream in ("feed", "feed-b", "")
    for number in range(6)
]
BATCH_IDS = UPLOADS + MICRO_BATCHES


def stored(entries):
    return BatchLedger(json.loads(json.dumps(entries)))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from(BATCH_IDS)), st.sampled_from(BatchState))
    )
)
def test_ledger_returns_latest_state_for_each_batch(updates):
    ledger, expected = BatchLedger(), {}
    for batch_ids, state in updates:
        ledger = stored(ledger.notes_with(batch_ids, state))
        expected |= dict.fromkeys(batch_ids, state)
    assert sorted(ledger) == sorted(expected) and len(ledger) == len(expected)
    assert list(map(ledger.get, BATCH_IDS)) == list(map(expected.get, BATCH_IDS))


def test_consecutive_micro_batches_share_one_entry_until_split_by_retraction():
    entries = BatchLedger().notes_with(
        (format_micro_batch_id("feed", number) for number in range(10_000)),
        BatchState.COUNTED,
    )
    assert entries == {"feed-0000000000": ["counted", 10_000]}
    assert stored(entries).notes_with(["feed-0000000040"], BatchState.RETRACTED) == {
        "feed-0000000000": ["counted", 40],
        "feed-0000000040": ["retracted", 1],
        "feed-0000000041": ["counted", 9959],
    }


def test_individual_micro_batch_entries_are_compacted_on_next_update():
    ledger = BatchLedger(
        {"feed-0000000001": "counted", "b1": "retracted", "feed-0000000000": "counted"}
    )
    entries = ledger.notes_with(["b2"], BatchState.COUNTED)
    assert entries == {
        "b1": "retracted",
        "b2": "counted",
        "feed-0000000000": ["counted", 2],
    }
    assert "b2" not in ledger
