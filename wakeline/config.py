"""Settings and fixed vocabularies shared by the vessel-track jobs.

Thresholds are plain values passed into the operators as literals, so
Catalyst folds them into the generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DetectionSettings:
    """Speed and turn thresholds for the event detectors (knots and degrees)."""

    arrival_speed_max: float = 1.0
    departure_speed_min: float = 1.5
    anchoring_speed_max: float = 0.5
    stopped_min_rows: int = 2
    deviation_bearing_threshold: float = 45.0
    # Tracks are windowed per (vessel, time bucket) so that one busy vessel id
    # is spread over many tasks; the last ping of each bucket is carried into
    # the next one so "previous ping" stays exact across bucket edges.
    track_bucket_seconds: int = 3600
    # Length of the hexadecimal part of event ids (md5 based, 4 bits per digit).
    event_id_digits: int = 32


DEFAULT_SETTINGS = DetectionSettings()


# Header aliases per ping field, in priority order; matching is case-sensitive
# and the first alias present wins.
FIELD_ALIASES: dict[str, tuple[str, ...]] = {
    "mmsi": ("MMSI", "mmsi", "vessel_id", "VesselID", "VESSEL_ID"),
    "lat": ("LAT", "Latitude", "lat", "latitude", "LATITUDE"),
    "lon": ("LON", "Longitude", "lon", "longitude", "LONGITUDE"),
    "ts": ("BaseDateTime", "Timestamp", "timestamp", "TIME", "time", "DATETIME", "ts"),
    "sog": ("SOG", "sog", "Speed", "speed", "SPEED"),
    "cog": ("COG", "cog", "Course", "course", "COURSE"),
    "vessel_name": ("VesselName", "vessel_name", "Name", "name", "VESSEL_NAME"),
    "destination": ("Destination", "destination", "DESTINATION", "dest", "Dest"),
    "eta": ("ETA", "eta", "EstimatedArrival", "estimated_arrival"),
    "nav_status": ("Status", "status", "NavStatus", "nav_status"),
}

REQUIRED_FIELDS = ("mmsi", "lat", "lon", "ts")
NUMERIC_FIELDS = ("lat", "lon", "sog", "cog")
TEXT_FIELDS = ("vessel_name", "destination", "eta", "nav_status")

# Report-time layouts tried in order (Spark datetime patterns).
TIME_LAYOUTS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy HH:mm")

# Event types in precedence order: a lower position wins when one event must
# be chosen per vessel and minute.
EVENT_TYPES = ("ARRIVAL", "DEPARTURE", "ANCHORING", "ROUTE_DEVIATION")

# Maritime regions as (name, south, north, west, east), all edges inclusive.
# Order matters: the first box containing a point names it.
REGION_BOXES: tuple[tuple[str, float, float, float, float], ...] = (
    ("Boston Harbor", 42.20, 42.45, -71.10, -70.85),
    ("Long Island Sound", 40.80, 41.60, -74.00, -71.80),
    ("Port of New York/New Jersey", 40.40, 40.80, -74.30, -73.70),
    ("Delaware Bay", 38.50, 40.00, -75.70, -74.80),
    ("Chesapeake Bay", 36.80, 39.60, -76.60, -75.40),
    ("Port of Charleston", 32.65, 32.90, -80.05, -79.85),
    ("Port of Savannah", 31.90, 32.20, -81.30, -80.80),
    ("Port of Jacksonville", 30.20, 30.50, -81.75, -81.40),
    ("Port of Miami", 25.70, 25.90, -80.25, -80.05),
    ("Tampa Bay", 27.40, 28.20, -83.00, -82.30),
    ("Port of New Orleans", 29.80, 30.20, -90.50, -89.80),
    ("Mississippi River Delta", 28.50, 30.00, -91.50, -88.80),
    ("Mobile Bay", 30.00, 30.80, -88.30, -87.80),
    ("Port of Houston / Galveston Bay", 29.20, 29.90, -95.20, -94.50),
    ("Port of Corpus Christi", 27.70, 28.00, -97.50, -97.10),
    ("Port of Los Angeles / Long Beach", 33.50, 34.10, -118.55, -117.90),
    ("San Francisco Bay", 37.30, 38.20, -122.70, -122.10),
    ("Port of Portland, OR", 45.40, 45.70, -122.90, -122.60),
    ("Puget Sound", 47.00, 48.60, -123.00, -122.00),
    ("Strait of Juan de Fuca", 48.00, 48.70, -124.70, -122.50),
    ("Prince William Sound", 59.50, 61.50, -148.50, -145.50),
    ("Gulf of Alaska", 54.00, 62.00, -162.00, -135.00),
    ("Gulf of Mexico", 18.00, 31.00, -98.00, -80.00),
    ("Caribbean Sea", 8.00, 23.50, -87.00, -59.00),
    ("US East Coast (offshore)", 25.00, 47.00, -80.00, -65.00),
    ("US West Coast (offshore)", 32.00, 50.00, -130.00, -117.00),
    ("English Channel", 49.00, 52.00, -5.50, 3.00),
    ("North Sea", 51.00, 62.00, -5.00, 12.00),
    ("Baltic Sea", 53.00, 66.00, 9.00, 31.00),
    ("Mediterranean Sea", 30.00, 46.00, -6.00, 42.00),
    ("Black Sea", 40.50, 47.00, 27.50, 42.00),
    ("Red Sea", 12.00, 30.50, 32.00, 45.00),
    ("Persian Gulf", 22.50, 30.50, 47.50, 57.00),
    ("Arabian Sea", 4.00, 25.50, 55.00, 80.00),
    ("Bay of Bengal", 4.00, 23.00, 80.00, 100.00),
    ("Strait of Malacca", 1.00, 6.00, 99.00, 104.50),
    ("South China Sea", 0.00, 23.00, 100.00, 122.00),
    ("East China Sea", 22.00, 34.00, 117.00, 132.00),
    ("Sea of Japan", 33.00, 45.00, 128.00, 142.00),
    ("Yellow Sea", 31.00, 41.00, 118.00, 127.00),
    ("North Atlantic Ocean", 0.00, 70.00, -80.00, 0.00),
    ("South Atlantic Ocean", -70.00, 0.00, -65.00, 20.00),
    ("North Pacific Ocean", 0.00, 66.00, -180.00, -100.00),
    ("South Pacific Ocean", -70.00, 0.00, -180.00, -65.00),
    ("Indian Ocean", -70.00, 25.00, 20.00, 150.00),
    ("Southern Ocean", -90.00, -60.00, -180.00, 180.00),
    ("Arctic Ocean", 66.00, 90.00, -180.00, 180.00),
)

# Eight compass words, indexed by round(degrees / 45) mod 8.
COMPASS_WORDS = ("north", "northeast", "east", "southeast", "south", "southwest", "west", "northwest")


@dataclass(frozen=True)
class VoyageSettings:
    """Thresholds of the voyage job's operating-state rules."""

    near_distance: float = 5000.0
    slow_speed: float = 2.0
    berth_idle_speed: float = 0.1
    trend_window_hours: int = 3
    presence_half_width: int = 3
    presence_threshold: float = 0.5
    # Per-vessel work is split into ordered blocks (see operators.sequence):
    # rows per position block, hours per trend bucket, ids per id bucket.
    position_block: int = 4096
    trend_bucket_hours: int = 24
    id_bucket: int = 1 << 16
    measures: tuple[tuple[str, str], ...] = field(
        default=(
            ("speed", "speed"),
            ("distance_to_anchorage", "anchorage"),
            ("distance_to_terminal", "terminal"),
            ("draught", "draught"),
        )
    )


DEFAULT_VOYAGE_SETTINGS = VoyageSettings()
