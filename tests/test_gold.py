from datetime import date, datetime

from pyspark.sql import functions as F

from contrail.operators import bronze, gold, quality
from tests.flights import flight, landed_frame

T0 = datetime(2025, 3, 1)


def clean(spark, rules, rows):
    return quality.clean_rows(quality.score_rows(bronze.bronze_rows(landed_frame(spark, rows)), rules))


def test_kpi_buckets_and_haul_bands(spark, rules):
    delays = [0.0, 15.0, 16.0, 60.0, 120.0, 121.0, None]
    distances = [499.0, 500.0, 1499.0, 1500.0, 499.0, 500.0, 1500.0]
    rows = [flight(file_modified=T0, ArrDelay=a, Distance=d) for a, d in zip(delays, distances)]
    rows.append(flight(file_modified=T0, Cancelled=1.0, DepTime=None, ArrTime=None, ArrDelay=None,
                       TaxiIn=None, AirTime=None, ActualElapsedTime=None, CancellationCode="B"))
    kpi = gold.airline_monthly_kpi(clean(spark, rules, rows)).first()
    assert (kpi.total_flights, kpi.operated_flights, kpi.cancelled_flights) == (8, 7, 1)
    assert kpi.on_time_flights == 2
    assert (kpi.flights_early_or_ontime, kpi.flights_delayed_1_to_15, kpi.flights_delayed_16_to_60,
            kpi.flights_delayed_61_to_120, kpi.flights_delayed_over_120) == (1, 1, 2, 1, 1)
    assert (kpi.operated_short_haul, kpi.operated_medium_haul, kpi.operated_long_haul) == (2, 3, 2)
    assert kpi.on_time_pct == 28.57 and kpi.cancellation_rate == 12.5 and kpi.completion_factor == 87.5
    assert kpi.total_miles_flown == sum(distances)


def test_all_cancelled_carrier_month_has_null_rates(spark, rules):
    rows = [flight(file_modified=T0, Cancelled=1.0, DepTime=None, ArrTime=None, ArrDelay=None,
                   DepDelay=None, TaxiOut=None, TaxiIn=None, AirTime=None, ActualElapsedTime=None)] * 2
    kpi = gold.airline_monthly_kpi(clean(spark, rules, rows)).first()
    assert kpi.on_time_pct is None and kpi.p50_arr_delay_min is None and kpi.cancellation_rate == 100.0
    assert kpi.total_miles_flown == 0.0


def test_time_blocks_and_periods(spark, rules):
    blocks = ["0500-0559", "0600-0659", "0900-0959", "1000-1059", "1400-1459", "1500-1559", "1900-1959",
              "2000-2059", "NA", "", None]
    rows = [flight(file_modified=T0, DepTimeBlk=b) for b in blocks]
    out = {r.dep_time_block: (r.dep_hour, r.time_period)
           for r in gold.time_block_performance(clean(spark, rules, rows)).collect()}
    assert "" not in out and None not in out
    assert out["0500-0559"] == (5, "Off-Peak (20-5)") and out["0600-0659"] == (6, "Morning Peak (6-9)")
    assert out["0900-0959"][1] == "Morning Peak (6-9)" and out["1000-1059"][1] == "Midday (10-14)"
    assert out["1400-1459"][1] == "Midday (10-14)" and out["1500-1559"][1] == "Evening Peak (15-19)"
    assert out["1900-1959"][1] == "Evening Peak (15-19)" and out["2000-2059"][1] == "Off-Peak (20-5)"
    assert out["NA"] == (None, "Off-Peak (20-5)")


def test_route_labels_split_groups_and_share_can_exceed_100(spark, rules):
    rows = [flight(file_modified=T0, Reporting_Airline="AA"), flight(file_modified=T0, Reporting_Airline="AA"),
            flight(file_modified=T0, Reporting_Airline="AA", OriginCityName="ALPHA, AL"),
            flight(file_modified=T0, Reporting_Airline="BB", OriginCityName=None, OriginStateName=None)]
    c = clean(spark, rules, rows)
    routes = {(r.origin_city, r.origin_state): r for r in gold.route_summary(c).collect()}
    assert len(routes) == 3
    assert routes[("Alpha, AL", "Alpha")].top_carrier_market_share == 150.0
    assert routes[("AAA", "")].num_carriers == 1
    assert gold.route_monthly_kpi(c).count() == 3


def test_airport_ops_counts_each_flight_twice(spark, rules):
    rows = [flight(file_modified=T0), flight(file_modified=T0, Origin="BBB", Dest="AAA", DayOfWeek=6),
            flight(file_modified=T0, DayOfWeek=9)]
    c = clean(spark, rules, rows)
    ops = gold.airport_daily_ops(c)
    assert ops.agg(F.sum("total_flights")).first()[0] == 2 * c.count()
    names = {r.day_of_week_name: r.is_weekend for r in ops.collect()}
    assert names == {"Wednesday": "Weekday", "Saturday": "Weekend", "Unknown": "Weekday"}


def test_cancellations_by_code_and_delay_causes(spark, rules):
    cancel = dict(Cancelled=1.0, DepTime=None, ArrTime=None, ArrDelay=None, TaxiIn=None, AirTime=None,
                  ActualElapsedTime=None)
    rows = [flight(file_modified=T0, CancellationCode="A", **cancel), flight(file_modified=T0, **cancel),
            flight(file_modified=T0, CancellationCode="Z", **cancel), flight(file_modified=T0),
            flight(file_modified=T0, ArrDelay=30.0, CarrierDelay=20.0, WeatherDelay=0.0, NASDelay=10.0,
                   SecurityDelay=None, LateAircraftDelay=0.0),
            flight(file_modified=T0, ArrDelay=40.0)]
    c = clean(spark, rules, rows)
    codes = {r.cancellation_code: r for r in gold.cancellation_analysis(c).collect()}
    assert codes["A"].cancellation_reason == "Carrier" and codes[None].cancellation_reason == "Unknown"
    assert codes["Z"].cancellation_reason == "Unknown" and codes["A"].reason_share_pct == 33.33
    assert codes["A"].airline_total_flights == 6 and codes["A"].cancellation_rate_pct == 16.67
    causes = gold.delay_cause_analysis(c).first()
    assert causes.total_delayed_flights == 2 and causes.avg_carrier_delay_min == 20.0
    assert causes.avg_security_delay_min is None and causes.total_security_delay_min == 0.0
    assert causes.controllable_delay_pct == 66.67 and causes.flights_nas_delay == 1


def test_trend_uses_rows_not_months(spark, rules):
    months = [(2024, m) for m in range(1, 13)] + [(2025, 2), (2025, 3)]
    rows = []
    for i, (y, m) in enumerate(months):
        late = [flight(file_modified=T0, Year=y, Month=m, FlightDate=date(y, m, 1), ArrDelay=60.0)] * (i % 3)
        rows += [flight(file_modified=T0, Year=y, Month=m, FlightDate=date(y, m, 1))] * 3 + late
    trend = gold.monthly_trend(gold.airline_monthly_kpi(clean(spark, rules, rows)))
    by_month = {(r.year, r.month): r for r in trend.collect()}
    first = by_month[(2024, 1)]
    assert first.prev_month_otp is None and first.otp_trend_direction == "Stable"
    after_gap = by_month[(2025, 2)]
    assert after_gap.prev_month_otp == by_month[(2024, 12)].on_time_pct
    # Twelve rows back, not twelve months: 2025-01 is missing, so it lands on 2024-02.
    assert by_month[(2025, 3)].yoy_otp == by_month[(2024, 2)].on_time_pct
    assert after_gap.otp_rank == 1 and after_gap.volume_rank == 1
