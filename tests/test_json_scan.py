"""The byte-faithful JSON scanning helpers, without Spark."""

from __future__ import annotations

from eventide.functions.json_scan import field_lengths, scan_envelope, simple_upper, upper_field


def test_object_payload_keeps_its_bytes():
    body = '{"event_id":"e1","event_type":"t","payload": {"x": 1.50,  "y":"u"}}'
    parsed, eid, etype, payload, was_string, occurred = scan_envelope(body)
    assert (parsed, eid, etype, was_string, occurred) == (True, "e1", "t", False, None)
    assert payload == '{"x": 1.50,  "y":"u"}'


def test_string_payload_is_unescaped_once():
    body = '{"event_id":"e","event_type":"t","payload":"{\\"url\\":\\"/p\\"}","occurred_at":5}'
    assert scan_envelope(body)[3:] == ('{"url":"/p"}', True, 5)


def test_envelope_rejects():
    bad = [
        "not json", "", "[1,2]", '{"event_id":1,"event_type":"t","payload":{}}',
        '{"event_id":"a","event_type":"t"}',
        '{"event_id":"a","event_id":"b","event_type":"t","payload":{}}',
        '{"event_id":"a","event_type":"t","payload":{}} trailing',
        '{"event_id":"a","event_type":"t","payload":NaN}',
    ]
    for body in bad:
        assert scan_envelope(body)[0] is False, body


def test_null_payload_and_spaces_are_accepted():
    parsed, _, _, payload, was_string, _ = scan_envelope('  {"event_id":" ","event_type":"t","payload":null} \n')
    assert parsed and payload == "null" and was_string is False


def test_event_time_must_be_a_plain_nonzero_int64():
    def t(value):
        return scan_envelope('{"event_id":"a","event_type":"t","payload":{},"occurred_at":' + value + "}")[5]
    assert t("123") == 123 and t("-5") == -5
    assert [t(v) for v in ['"123"', "0", "1.5", "1e3", "null", "9223372036854775808"]] == [None] * 6
    assert t("9223372036854775807") == 9223372036854775807


def test_field_lengths_count_bytes():
    shape, lengths = field_lengths('{"url": "é", "n": 12.50, "z": null}', ["url", "n", "z", "missing"])
    assert shape == "object" and lengths == [2, 5, 4, None]
    assert field_lengths('{"a":1,"a":2}', ["a"])[0] == "repeated_key"
    assert field_lengths('"text"', ["a"]) == ("not_object", [None])


def test_upper_field_is_byte_exact():
    assert upper_field('{"amount_cents": 1000, "currency": "usd"}') == (True, '{"amount_cents": 1000, "currency": "USD"}')
    assert upper_field('{"currency": 5}') == (True, '{"currency": 5}')
    assert upper_field('{"nested": {"currency": "usd"}}') == (True, '{"nested": {"currency": "usd"}}')
    assert upper_field('{"currency": "usd"') == (False, '{"currency": "usd"')
    assert simple_upper("straße") == "STRAßE"
