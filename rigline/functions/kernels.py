"""Per-group pandas/NumPy kernels run inside ``applyInPandas``.

This module imports only NumPy and pandas and is pickled by value, so
executors need no copy of the package to run it.
"""

from __future__ import annotations


import numpy as np
import pandas as pd

# Trip rule thresholds.
UNMOTION_END_MIN = 5.0
MAIN_POWER_GAP_MIN = 45.0
BATTERY_GAP_MIN = 15.0

# Cause codes driving the state machine.
CAUSE_MOTION = 4
CAUSE_UNMOTION = 5
CAUSE_SAFETY = 11
BUS_CONNECTED = 2

END_UNMOTION = "UNMOTION"
END_GNSS = "GNSS DISTANCE TO ZERO"
END_LACK = "LACK OF MESSAGES"
END_LOSS = "LOSS OF MESSAGES"
END_MODE = "TRANSPORT MODE CHANGE"
END_SAFETY = "SAFETY MESSAGE"
END_POWER = "EBS(CAN_ACTIVITY)/POWERSOURCE"

TRIP_OUTPUT = [
    "carry", "stop_move", "episode", "trip_begin", "trip_end", "end_cause", "begin_latitude", "begin_longitude",
    "end_latitude", "end_longitude", "trip_motion", "trip_power_source", "km", "is_last",
]


def _gap_limit(power_source) -> float:
    return MAIN_POWER_GAP_MIN if power_source == 1 else BATTERY_GAP_MIN


def _power_bus_ends(can, power, trip_can, trip_power) -> bool:
    """Battery->main with the bus newly connected, or main->battery with the bus lost."""
    if power == trip_power:
        return False
    if trip_power == 0:
        return trip_can != BUS_CONNECTED and can == BUS_CONNECTED
    return trip_can == BUS_CONNECTED and can != BUS_CONNECTED


def _km(odometer, next_odometer) -> float:
    if next_odometer is None or not next_odometer > 0:
        return 0.0
    return round((next_odometer - odometer) / 10.0, 1)


# Carry tag of a vehicle-day whose result does not depend on the stored state.
ANY_CARRY = -1


def _value(x):
    return None if x is None or x != x else x


def _segment(cols: dict, lo: int, hi: int, carry: int, out: dict) -> None:
    """Label rows lo..hi-1 (one vehicle-day, sorted by time); append results to ``out`` lists.

    ``carry`` = 1 means the stored state says the vehicle was moving at its
    previous position (``prev_time``/``prev_odometer``); the first row then
    continues the trip if the gap is under the power-source limit.
    """
    t = cols["position_time"]
    cause, motion, power, can = cols["cause"], cols["motion"], cols["power_source"], cols["can_activity"]
    gnss, lat, lon, odo = cols["gnss_distance"], cols["latitude"], cols["longitude"], cols["odometer"]
    prev_time = _value(cols["prev_time"][lo])
    prev_odo = _value(cols["prev_odometer"][lo])
    n = hi - lo
    stop_move = [0] * n
    episode_of = [0] * n
    trip_of = [None] * n
    power_of = [None] * n
    km_of = [0.0] * n
    in_trip = False
    moving = 0
    episode = 1
    unmotion_since = None
    trip = None
    trips = []
    known_lat = known_lon = None

    def close(i, why):
        trip["end"] = t[i]
        trip["end_cause"] = why
        la, lo_ = _value(lat[i]), _value(lon[i])
        trip["end_lat"] = la if la not in (None, 0) else known_lat
        trip["end_lon"] = lo_ if lo_ not in (None, 0) else known_lon
        return False

    for k in range(n):
        i = lo + k
        c = _value(cause[i])
        carry_km = 0.0
        if k == 0 and carry == 1 and prev_time is not None:
            if (t[i] - prev_time) / 60.0 < _gap_limit(_value(power[i])):
                c = CAUSE_MOTION
                carry_km = _km(prev_odo, _value(odo[i])) if prev_odo is not None else 0.0
        if not in_trip and c == CAUSE_MOTION:
            in_trip = True
            moving = 1
            unmotion_since = None
            trip = {
                "begin": t[i], "power": _value(power[i]), "can": _value(can[i]), "motion": _value(motion[i]),
                "begin_lat": _value(lat[i]), "begin_lon": _value(lon[i]),
            }
            trips.append(trip)
            if k > 0:
                episode += 1
        if in_trip:
            has_next = k + 1 < n
            if c == CAUSE_UNMOTION and unmotion_since is None:
                unmotion_since = t[i]
            elif unmotion_since is not None and c == CAUSE_MOTION:
                unmotion_since = None
            elif unmotion_since is not None and (t[i] - unmotion_since) / 60.0 >= UNMOTION_END_MIN:
                unmotion_since = None
                in_trip = close(i, END_UNMOTION)
            if in_trip and has_next:
                g, ng = _value(gnss[i]), _value(gnss[i + 1])
                if g is not None and ng is not None and g > 0 and ng < g:
                    in_trip = close(i, END_GNSS)
            if in_trip:
                if not has_next:
                    in_trip = close(i, END_LOSS)
                elif (t[i + 1] - t[i]) / 60.0 >= _gap_limit(trip["power"]):
                    in_trip = close(i, END_LACK)
            if in_trip and trip["motion"] in (3, 5) and _value(motion[i]) == 4:
                in_trip = close(i, END_MODE)
            if in_trip and c == CAUSE_SAFETY:
                in_trip = close(i, END_SAFETY)
            if in_trip and _power_bus_ends(_value(can[i]), _value(power[i]), trip["can"], trip["power"]):
                in_trip = close(i, END_POWER)
            trip_of[k] = len(trips) - 1
        next_odo = _value(odo[i + 1]) if k + 1 < n else None
        km_of[k] = _km(_value(odo[i]), next_odo) + carry_km
        stop_move[k] = moving
        episode_of[k] = episode
        power_of[k] = trip["power"] if (moving and in_trip) else _value(power[i])
        if not in_trip:
            if moving:
                episode += 1
            moving = 0
            unmotion_since = None
            known_lat = known_lon = None
        la, lo_ = _value(lat[i]), _value(lon[i])
        if la not in (None, 0):
            known_lat = la
        if lo_ not in (None, 0):
            known_lon = lo_
    for k in range(n):
        tr = trips[trip_of[k]] if trip_of[k] is not None else None
        out["row"].append(lo + k)
        out["carry"].append(carry)
        out["stop_move"].append(stop_move[k])
        out["episode"].append(episode_of[k])
        out["trip_power_source"].append(power_of[k])
        out["km"].append(km_of[k])
        out["is_last"].append(k == n - 1)
        out["trip_begin"].append(tr["begin"] if tr else None)
        out["trip_end"].append(tr.get("end") if tr else None)
        out["end_cause"].append(tr.get("end_cause") if tr else None)
        out["begin_latitude"].append(tr["begin_lat"] if tr else None)
        out["begin_longitude"].append(tr["begin_lon"] if tr else None)
        out["end_latitude"].append(tr.get("end_lat") if tr else None)
        out["end_longitude"].append(tr.get("end_lon") if tr else None)
        out["trip_motion"].append(tr["motion"] if tr else None)


SEGMENT_INPUT = [
    "vehicle", "customer", "day", "position_time", "cause", "motion", "power_source", "can_activity", "gnss_distance",
    "latitude", "longitude", "odometer", "prev_time", "prev_odometer",
]


def segment_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Both carry-in variants of every vehicle-day in ``rows`` (sorted by vehicle, day, time)."""
    cols = {c: rows[c].tolist() for c in SEGMENT_INPUT}
    out = {k: [] for k in ["row", *TRIP_OUTPUT]}
    vehicle, day = cols["vehicle"], cols["day"]
    n = len(rows)
    lo = 0
    while lo < n:
        hi = lo + 1
        while hi < n and vehicle[hi] == vehicle[lo] and day[hi] == day[lo]:
            hi += 1
        prev_time = _value(cols["prev_time"][lo])
        if prev_time is None or (cols["position_time"][lo] - prev_time) / 60.0 >= MAIN_POWER_GAP_MIN:
            _segment(cols, lo, hi, ANY_CARRY, out)  # the stored state cannot change this day
        else:
            _segment(cols, lo, hi, 0, out)
            _segment(cols, lo, hi, 1, out)
        lo = hi
    idx = out.pop("row")
    res = rows.iloc[idx].reset_index(drop=True)
    for k in TRIP_OUTPUT:
        res[k] = pd.Series(out[k], dtype=object) if k not in ("km", "is_last") else out[k]
    return res


def segment_partition(batches):
    """mapInPandas body: batches of rows sorted by (vehicle, day, time); a vehicle-day may span batches."""
    pending = None
    for pdf in batches:
        if pending is not None and len(pending):
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if not len(pdf):
            continue
        last = (pdf["vehicle"].iloc[-1], pdf["day"].iloc[-1])
        tail = (pdf["vehicle"] == last[0]) & (pdf["day"] == last[1])
        pending = pdf[tail]
        ready = pdf[~tail]
        if len(ready):
            yield segment_rows(ready)
    if pending is not None and len(pending):
        yield segment_rows(pending)


# Brake performance model: Huber regression of y on (pressure, load in t),
# scored at 6.5 bar and the vehicle's maximum load.
BRAKE_WINDOW = 200
REFERENCE_PRESSURE = 6.5
HUBER_T = 1.345
MAD_NORMALISER = 0.6745

SCORE_SCHEMA = (
    "vehicle bigint, window_start_ts timestamp, window_end_ts timestamp, newest_event_id bigint, "
    "n_events int, bpv double, inc double, confidence double, bpv_low double, bpv_high double, mean_load_t double"
)


def huber_irls(X: np.ndarray, y: np.ndarray, t: float = HUBER_T, max_iter: int = 50, tol: float = 1e-8):
    """Huber M-estimates for a stack of regressions without intercept.

    X: (W, n, p), y: (W, n).  Least-squares start, scale = median|r|/0.6745
    re-estimated each step, stop when the deviance changes < tol or after
    ``max_iter`` steps.  Returns (theta (W, p), cov (W, p, p), ok (W,)); ``ok``
    is false for singular designs or zero scale.
    """
    W, n, p = X.shape
    xtx = np.einsum("wni,wnj->wij", X, X)
    det = np.linalg.det(xtx)
    norm = np.prod(np.einsum("wii->wi", xtx), axis=1)
    ok = np.abs(det) > 1e-12 * np.where(norm > 0, norm, 1.0)
    safe = np.where(ok[:, None, None], xtx, np.eye(p)[None])

    def wls(weights):
        xw = X * weights[..., None]
        a = np.einsum("wni,wnj->wij", xw, X)
        b = np.einsum("wni,wn->wi", xw, y)
        a = np.where(ok[:, None, None], a, np.eye(p)[None])
        det_a = np.linalg.det(a)
        a = np.where((np.abs(det_a) > 0)[:, None, None], a, np.eye(p)[None])
        return np.linalg.solve(a, b[..., None])[..., 0]

    def rho(z):
        az = np.abs(z)
        return np.where(az <= t, 0.5 * z * z, t * az - 0.5 * t * t)

    theta = wls(np.ones((W, n)))
    resid = y - np.einsum("wni,wi->wn", X, theta)
    scale = np.median(np.abs(resid), axis=1) / MAD_NORMALISER
    active = ok & (scale > 0)
    dev = np.where(active, rho(resid / np.where(scale > 0, scale, 1)[:, None]).sum(axis=1), np.inf)
    for _ in range(max_iter - 1):
        if not active.any():
            break
        z = resid / np.where(scale > 0, scale, 1)[:, None]
        az = np.abs(z)
        weights = np.where(az <= t, 1.0, t / np.where(az > 0, az, 1.0))
        new_theta = wls(weights)
        theta = np.where(active[:, None], new_theta, theta)
        resid = y - np.einsum("wni,wi->wn", X, theta)
        new_scale = np.median(np.abs(resid), axis=1) / MAD_NORMALISER
        scale = np.where(active, new_scale, scale)
        zero = active & (scale <= 0)
        ok = ok & ~zero
        new_dev = rho(resid / np.where(scale > 0, scale, 1)[:, None]).sum(axis=1)
        converged = np.abs(new_dev - dev) < tol
        dev = np.where(active, new_dev, dev)
        active = active & ~converged & ~zero
    s = np.where(scale > 0, scale, 1.0)
    z = resid / s[:, None]
    psi = np.clip(z, -t, t)
    dpsi = (np.abs(z) <= t).astype(float)
    m = dpsi.mean(axis=1)
    var = dpsi.var(axis=1)
    m_safe = np.where(m > 0, m, np.nan)
    k = 1 + (p / n) * var / m_safe**2
    factor = k**2 * (np.sum(psi**2, axis=1) / (n - p)) * s**2 / m_safe**2
    cov = factor[:, None, None] * np.linalg.inv(safe)
    ok = ok & (scale > 0) & np.isfinite(factor)
    return theta, cov, ok


def score_windows(pdf: pd.DataFrame, window: int = BRAKE_WINDOW) -> pd.DataFrame:
    """Scores of every full window ending at an own row of one (vehicle, chunk)."""
    pdf = pdf.sort_values("seq", kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    if n < window:
        return pd.DataFrame(columns=[c.split()[0] for c in SCORE_SCHEMA.split(", ")])
    ends = np.arange(window - 1, n)
    ends = ends[pdf["own"].to_numpy()[ends]]
    if len(ends) == 0:
        return pd.DataFrame(columns=[c.split()[0] for c in SCORE_SCHEMA.split(", ")])
    idx = ends[:, None] - np.arange(window - 1, -1, -1)[None, :]
    pressure = pdf["brake_average"].to_numpy(float)[idx]
    pressure[:, -1] = pdf["pressure_adj"].to_numpy(float)[ends]
    load = pdf["load_t"].to_numpy(float)[idx]
    y = pdf["y"].to_numpy(float)[idx]
    X = np.stack([pressure, load], axis=2)
    theta, cov, ok = huber_irls(X, y)
    x = np.stack([np.full(len(ends), REFERENCE_PRESSURE), pdf["max_load_kg"].to_numpy(float)[ends] / 1000], axis=1)
    bpv = np.einsum("wi,wi->w", x, theta)
    inc = 2 * np.sqrt(np.einsum("wi,wij,wj->w", x, cov, x))
    bpv = np.where(ok, bpv, np.nan)
    inc = np.where(ok, inc, np.nan)
    ts = pdf["message_time"]
    return pd.DataFrame(
        {
            "vehicle": pdf["vehicle"].to_numpy()[ends],
            "window_start_ts": ts.to_numpy()[idx[:, 0]],
            "window_end_ts": ts.to_numpy()[ends],
            "newest_event_id": pdf["event_id"].to_numpy()[ends],
            "n_events": np.full(len(ends), window, dtype="int32"),
            "bpv": bpv,
            "inc": inc,
            "confidence": 100 - inc,
            "bpv_low": bpv - inc,
            "bpv_high": bpv + inc,
            "mean_load_t": load.mean(axis=1),
        }
    )




def window_scorer(window: int):
    """A per-group function scoring windows of ``window`` events."""

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        return score_windows(pdf, window)

    return score
