"""Analytics queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import comovement, market, peers, risk, series, studies
from closebell.operators.queries import company_daily
from closebell.sources.inputs import Inputs


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust each ticker's closing prices for dividends and splits."""
    return series.adjusted_closes(Inputs(spark, data_dir).daily_prices())


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ticker's prices into weekly, monthly and quarterly OHLCV bars."""
    return series.period_bars(Inputs(spark, data_dir).daily_prices())


def filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's closing price across missing trading sessions."""
    return series.filled_closes(Inputs(spark, data_dir).daily_prices())


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's moving average crossovers and their forward returns."""
    return series.average_crossovers(company_daily(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's fast and slow exponential moving averages and MACD signal line."""
    return series.exponential_averages(Inputs(spark, data_dir).daily_prices())


def yearly_range_and_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 52-week closing high and low and trailing dividend yield."""
    return risk.yearly_range_and_yield(Inputs(spark, data_dir).daily_prices())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return risk.max_drawdown(Inputs(spark, data_dir).daily_prices())


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's historical one-day 95% value at risk and expected shortfall."""
    return risk.value_at_risk(company_daily(spark, data_dir))


def ticker_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the equal-weighted market."""
    return risk.ticker_beta(Inputs(spark, data_dir).daily_prices())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts and the advance-decline line."""
    return market.market_breadth(company_daily(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover by sector and month, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return market.turnover_rollup(inputs.daily_prices(), inputs.companies())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles per sector and month."""
    return market.approx_return_quantiles(company_daily(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers traded over trailing 7-, 30- and 90-day windows."""
    return market.approx_active_tickers(Inputs(spark, data_dir).daily_prices())


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly returns by quintile of prior-month return."""
    return studies.momentum_quintiles(Inputs(spark, data_dir).daily_prices())


def volume_spike_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returns on and after volume spikes with those of non-spike days, per sector."""
    return studies.volume_spike_aftermath(company_daily(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving average crossover strategy against an all-company benchmark."""
    return studies.crossover_backtest(company_daily(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster highly correlated tickers within each sector."""
    inputs = Inputs(spark, data_dir)
    return comovement.comovement_groups(inputs.daily_prices(), inputs.companies())


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the first principal component of daily returns."""
    return comovement.market_factor(Inputs(spark, data_dir).daily_prices())


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five nearest peers by return correlation."""
    return peers.similar_tickers(Inputs(spark, data_dir).daily_prices())
