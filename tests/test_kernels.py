import numpy as np
import pandas as pd

from rigline.functions import kernels


def reference_huber(X, y, t=1.345, iters=50, tol=1e-8):
    """Plain single-regression IRLS written independently of the vectorised kernel."""
    theta = np.linalg.lstsq(X, y, rcond=None)[0]
    r = y - X @ theta
    s = np.median(np.abs(r)) / 0.6745
    dev = np.inf
    for _ in range(iters - 1):
        z = r / s
        w = np.where(np.abs(z) <= t, 1.0, t / np.abs(z))
        sw = np.sqrt(w)
        theta = np.linalg.lstsq(X * sw[:, None], y * sw, rcond=None)[0]
        r = y - X @ theta
        s = np.median(np.abs(r)) / 0.6745
        z = r / s
        new = np.sum(np.where(np.abs(z) <= t, 0.5 * z * z, t * np.abs(z) - 0.5 * t * t))
        if abs(new - dev) < tol:
            break
        dev = new
    return theta


def test_irls_matches_independent_loop_and_recovers_plant():
    rng = np.random.default_rng(7)
    W, n = 5, 200
    X = np.stack([rng.uniform(0.5, 6, (W, n)), rng.uniform(5, 35, (W, n))], axis=2)
    truth = np.array([0.05, -0.004])
    y = X @ truth + rng.normal(0, 0.01, (W, n))
    y[:, :10] += 2.0  # planted outliers
    theta, cov, ok = kernels.huber_irls(X, y)
    assert ok.all()
    for w in range(W):
        np.testing.assert_allclose(theta[w], reference_huber(X[w], y[w]), rtol=1e-6, atol=1e-9)
        np.testing.assert_allclose(theta[w], truth, atol=5e-3)
    assert np.all(np.linalg.eigvalsh(cov) > 0)


def test_irls_flags_singular_and_zero_scale():
    n = 200
    X = np.ones((2, n, 2))
    y = np.ones((2, n))
    _, _, ok = kernels.huber_irls(X, y)
    assert not ok.any()


def test_quadratic_form_value():
    x = np.array([6.5, 20.0])
    c = np.array([[-2.0, 1.0], [1.5, -0.5]])
    assert x @ c @ x == 40.5


def test_scores_one_window_per_full_set():
    n = 200
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({
        "vehicle": 1, "seq": np.arange(1, n + 1), "event_id": np.arange(n), "message_time": pd.date_range("2024-01-01", periods=n, freq="min"),
        "brake_average": rng.uniform(1, 5, n), "pressure_adj": rng.uniform(1, 5, n), "load_t": rng.uniform(5, 30, n),
        "y": rng.normal(0.1, 0.02, n), "max_load_kg": 24000.0, "own": True,
    })
    out = kernels.score_windows(pdf)
    assert len(out) == 1
    assert out["newest_event_id"].iloc[0] == n - 1
    assert np.isclose(out["confidence"].iloc[0], 100 - out["inc"].iloc[0])
    assert len(kernels.score_windows(pdf.iloc[:199])) == 0


def day(rows, prev_time=None, prev_odometer=None):
    cols = ["position_time", "cause", "motion", "power_source", "can_activity", "gnss_distance", "latitude", "longitude", "odometer"]
    pdf = pd.DataFrame(rows, columns=cols)
    pdf.insert(0, "vehicle", 1)
    pdf.insert(1, "customer", 1)
    pdf.insert(2, "day", "2024-01-01")
    pdf["prev_time"] = prev_time
    pdf["prev_odometer"] = prev_odometer
    return pdf[kernels.SEGMENT_INPUT]


def labels(pdf, carry=0):
    out = kernels.segment_rows(pdf)
    out = out[out["carry"].isin([carry, kernels.ANY_CARRY])].reset_index(drop=True)
    return out


M = 60.0


def test_unmotion_timer_ends_after_five_minutes():
    rows = [
        (0 * M, 4, 2, 1, 2, 10, 1.0, 1.0, 100),
        (1 * M, 5, 2, 1, 2, 20, 1.0, 1.0, 101),
        (3 * M, 1, 2, 1, 2, 30, 1.0, 1.0, 102),
        (6 * M, 1, 2, 1, 2, 40, 2.0, 2.0, 103),
        (7 * M, 1, 2, 1, 2, 50, 2.0, 2.0, 104),
    ]
    out = labels(day(rows))
    assert list(out["stop_move"]) == [1, 1, 1, 1, 0]
    assert out["end_cause"].iloc[0] == kernels.END_UNMOTION
    assert out["trip_end"].iloc[0] == 6 * M
    assert list(out["episode"]) == [1, 1, 1, 1, 2]


def test_motion_cancels_unmotion_and_gnss_drop_ends():
    rows = [
        (0 * M, 4, 2, 1, 2, 10, 1.0, 1.0, 100),
        (1 * M, 5, 2, 1, 2, 20, 1.0, 1.0, 101),
        (2 * M, 4, 2, 1, 2, 30, 1.0, 1.0, 102),
        (9 * M, 1, 2, 1, 2, 40, 0.0, 0.0, 103),
        (10 * M, 1, 2, 1, 2, 5, 3.0, 3.0, 104),
    ]
    out = labels(day(rows))
    assert out["end_cause"].iloc[0] == kernels.END_GNSS
    assert out["trip_end"].iloc[0] == 9 * M
    assert (out["end_latitude"].iloc[0], out["end_longitude"].iloc[0]) == (1.0, 1.0)  # zero end coordinate falls back
    assert list(out["stop_move"]) == [1, 1, 1, 1, 0]


def test_lack_of_messages_depends_on_start_power():
    battery = [(0, 4, 2, 0, 2, 10, 1.0, 1.0, 0), (16 * M, 1, 2, 0, 2, 20, 1.0, 1.0, 0)]
    main = [(0, 4, 2, 1, 2, 10, 1.0, 1.0, 0), (16 * M, 1, 2, 1, 2, 20, 1.0, 1.0, 0)]
    assert labels(day(battery))["end_cause"].iloc[0] == kernels.END_LACK
    out = labels(day(main))
    assert out["end_cause"].iloc[0] == kernels.END_LOSS
    assert out["trip_end"].iloc[0] == 16 * M


def test_mode_safety_and_power_rules():
    mode = [(0, 4, 3, 0, 0, 10, 1.0, 1.0, 0), (M, 1, 4, 0, 0, 20, 1.0, 1.0, 0), (2 * M, 1, 4, 0, 0, 30, 1.0, 1.0, 0)]
    assert labels(day(mode))["end_cause"].iloc[1] == kernels.END_MODE
    safety = [(0, 4, 2, 1, 2, 10, 1.0, 1.0, 0), (M, 11, 2, 1, 2, 20, 1.0, 1.0, 0), (2 * M, 1, 2, 1, 2, 30, 1.0, 1.0, 0)]
    assert labels(day(safety))["end_cause"].iloc[1] == kernels.END_SAFETY
    power = [(0, 4, 2, 0, 0, 10, 1.0, 1.0, 0), (M, 1, 2, 1, 2, 20, 1.0, 1.0, 0), (2 * M, 1, 2, 1, 2, 30, 1.0, 1.0, 0)]
    assert labels(day(power))["end_cause"].iloc[1] == kernels.END_POWER
    stays = [(0, 4, 2, 0, 0, 10, 1.0, 1.0, 0), (M, 1, 2, 1, 0, 20, 1.0, 1.0, 0), (2 * M, 1, 2, 1, 0, 30, 1.0, 1.0, 0)]
    assert labels(day(stays))["end_cause"].iloc[2] == kernels.END_LOSS


def test_episode_numbers_skip_between_back_to_back_trips():
    rows = [
        (0, 1, 1, 1, 2, 0, 1.0, 1.0, 0),
        (M, 4, 2, 1, 2, 10, 1.0, 1.0, 0),
        (2 * M, 11, 2, 1, 2, 20, 1.0, 1.0, 0),
        (3 * M, 4, 2, 1, 2, 30, 1.0, 1.0, 0),
        (4 * M, 1, 2, 1, 2, 40, 1.0, 1.0, 0),
    ]
    out = labels(day(rows))
    assert list(out["episode"]) == [1, 2, 2, 4, 4]
    assert list(out["stop_move"]) == [0, 1, 1, 1, 1]


def test_carry_in_continues_trip_and_adds_distance():
    rows = [(10 * M, 1, 2, 1, 2, 10, 1.0, 1.0, 120), (11 * M, 1, 2, 1, 2, 20, 1.0, 1.0, 130)]
    moving = labels(day(rows, prev_time=0.0, prev_odometer=100), carry=1)
    assert list(moving["stop_move"]) == [1, 1]
    assert moving["km"].iloc[0] == 1.0 + 2.0
    stopped = labels(day(rows, prev_time=0.0, prev_odometer=100), carry=0)
    assert list(stopped["stop_move"]) == [0, 0]
    stale = labels(day(rows, prev_time=-60 * M, prev_odometer=100), carry=1)
    assert list(stale["stop_move"]) == [0, 0]


def test_partition_stream_handles_groups_split_across_batches():
    rows = [(i * M, 4 if i == 0 else 1, 2, 1, 2, i, 1.0, 1.0, i) for i in range(6)]
    pdf = day(rows)
    whole = kernels.segment_rows(pdf)
    parts = pd.concat(list(kernels.segment_partition(iter([pdf.iloc[:2], pdf.iloc[2:5], pdf.iloc[5:]]))), ignore_index=True)
    cols = ["position_time", "carry", "stop_move", "episode", "end_cause"]
    assert set(whole["carry"]) == {kernels.ANY_CARRY}
    key = ["carry", "position_time"]
    pd.testing.assert_frame_equal(
        whole[cols].sort_values(key).reset_index(drop=True), parts[cols].sort_values(key).reset_index(drop=True)
    )
