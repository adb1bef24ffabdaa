"""Map projection of device coordinates and the service-area check.

Spark has no coordinate-transform function, so the ellipsoidal Lambert
conformal conic (Snyder, *Map Projections: A Working Manual*, USGS
Professional Paper 1395, 1987, ch. 15) is written as column arithmetic.  The
zone constants n, F and rho0 are computed once on the driver; each row costs a
handful of trigonometric expressions inside generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT_M = 1200.0 / 3937.0


@dataclass(frozen=True)
class LambertZone:
    """A two-parallel Lambert conformal conic zone on an ellipsoid."""

    semi_major_m: float
    inverse_flattening: float
    parallel_1_deg: float
    parallel_2_deg: float
    origin_lat_deg: float
    origin_lon_deg: float
    false_easting: float
    false_northing: float
    unit_m: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inverse_flattening
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def constants(self) -> tuple[float, float, float]:
        """(n, F, rho0) of the zone, rho0 in metres."""
        p1, p2, p0 = (math.radians(v) for v in (self.parallel_1_deg, self.parallel_2_deg, self.origin_lat_deg))
        n = math.log(self._m(p1) / self._m(p2)) / math.log(self._t(p1) / self._t(p2))
        big_f = self._m(p1) / (n * self._t(p1) ** n)
        rho0 = self.semi_major_m * big_f * self._t(p0) ** n
        return n, big_f, rho0

    def project_point(self, lat: float, lon: float) -> tuple[float, float]:
        """Plain-Python projection of one point, in zone units (for checks)."""
        n, big_f, rho0 = self.constants()
        rho = self.semi_major_m * big_f * self._t(math.radians(lat)) ** n
        theta = n * math.radians(lon - self.origin_lon_deg)
        x = rho * math.sin(theta) / self.unit_m + self.false_easting
        y = (rho0 - rho * math.cos(theta)) / self.unit_m + self.false_northing
        return x, y


# The utility's grid: state plane zone on GRS80 in US survey feet.  Standard
# parallels 34 deg 20 min and 36 deg 10 min north, origin 33 deg 45 min north
# 79 deg west, false easting 2,000,000 ft, false northing 0.
STATE_PLANE_FEET = LambertZone(
    semi_major_m=6378137.0,
    inverse_flattening=298.257222101,
    parallel_1_deg=34 + 20 / 60,
    parallel_2_deg=36 + 10 / 60,
    origin_lat_deg=33 + 45 / 60,
    origin_lon_deg=-79.0,
    false_easting=2000000.0,
    false_northing=0.0,
    unit_m=US_SURVEY_FOOT_M,
)

# The service area, edges inside: latitude 35.63 to 35.91, longitude -78.97 to -78.72.
SERVICE_AREA = (35.63, 35.91, -78.97, -78.72)


def project_columns(
    lat: Column, lon: Column, zone: LambertZone = STATE_PLANE_FEET, missing: str = "zero", decimals: int = 1
) -> tuple[Column, Column]:
    """(x, y) columns of the projected point, rounded to ``decimals``.

    A null latitude or longitude gives (0, 0) when ``missing='zero'`` and null
    when ``missing='null'``.  NaN or a latitude outside -90 to 90 gives null.
    """
    if missing not in ("zero", "null"):
        raise ValueError("missing must be 'zero' or 'null'")
    n, big_f, rho0 = zone.constants()
    e = zone.e
    phi = F.radians(lat)
    es = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
    rho = F.lit(zone.semi_major_m * big_f) * F.pow(t, F.lit(n))
    theta = F.lit(n) * F.radians(lon - F.lit(zone.origin_lon_deg))
    x = rho * F.sin(theta) / F.lit(zone.unit_m) + F.lit(zone.false_easting)
    y = (F.lit(rho0) - rho * F.cos(theta)) / F.lit(zone.unit_m) + F.lit(zone.false_northing)
    valid = ~F.isnan(lat) & ~F.isnan(lon) & (lat >= -90) & (lat <= 90)
    fill = F.lit(0.0) if missing == "zero" else F.lit(None).cast("double")
    absent = lat.isNull() | lon.isNull()
    out_x = F.when(absent, fill).when(valid, F.bround(x, decimals))
    out_y = F.when(absent, fill).when(valid, F.bround(y, decimals))
    return out_x, out_y


def outside_box(lat: Column, lon: Column, box: tuple[float, float, float, float] = SERVICE_AREA) -> Column:
    """True when a coordinate is null, NaN or outside the box (edges inside)."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    inside = lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi) & ~F.isnan(lat) & ~F.isnan(lon)
    return lat.isNull() | lon.isNull() | ~inside
