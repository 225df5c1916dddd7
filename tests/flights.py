"""Building small flight rows for tests."""

from datetime import date

LANDED_SCHEMA = (
    "Year int, Month int, DayofMonth int, DayOfWeek int, FlightDate date, Reporting_Airline string, "
    "Flight_Number_Reporting_Airline int, Tail_Number string, Origin string, OriginCityName string, "
    "OriginStateName string, Dest string, DestCityName string, DestStateName string, CRSDepTime int, "
    "DepTime int, DepDelay double, TaxiOut double, TaxiIn double, ArrTime int, ArrDelay double, "
    "Cancelled double, CancellationCode string, Diverted double, CRSElapsedTime double, "
    "ActualElapsedTime double, AirTime double, Distance double, CarrierDelay double, WeatherDelay double, "
    "NASDelay double, SecurityDelay double, LateAircraftDelay double, DepTimeBlk string, source_file string, "
    "file_modified timestamp")
COLUMNS = [part.strip().split(" ")[0] for part in LANDED_SCHEMA.split(",")]

BASE = dict(
    Year=2025, Month=1, DayofMonth=15, DayOfWeek=3, FlightDate=date(2025, 1, 15), Reporting_Airline="AA",
    Flight_Number_Reporting_Airline=100, Tail_Number="N1", Origin="AAA", OriginCityName="Alpha, AL",
    OriginStateName="Alpha", Dest="BBB", DestCityName="Beta, BE", DestStateName="Beta", CRSDepTime=800,
    DepTime=805, DepDelay=5.0, TaxiOut=10.0, TaxiIn=5.0, ArrTime=1000, ArrDelay=3.0, Cancelled=0.0,
    CancellationCode=None, Diverted=0.0, CRSElapsedTime=120.0, ActualElapsedTime=118.0, AirTime=100.0,
    Distance=700.0, CarrierDelay=None, WeatherDelay=None, NASDelay=None, SecurityDelay=None,
    LateAircraftDelay=None, DepTimeBlk="0800-0859",
    source_file="/landing/year=2025/month=01/flights_2025_01.csv", file_modified=None)


def flight(**changes):
    row = {**BASE, **changes}
    return tuple(row[c] for c in COLUMNS)


def landed_frame(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)
