"""Models fitted on historical data: issue causes, name matching, risks, rates and forecasts."""

from tieout.plans.models.anomalies import invoice_anomaly_scores
from tieout.plans.models.credits import retro_credit_risk
from tieout.plans.models.forecast import premium_forecast
from tieout.plans.models.life_rates import life_rate_fit
from tieout.plans.models.names import subscriber_match_model
from tieout.plans.models.notes import note_cause_classifier

__all__ = [
    "invoice_anomaly_scores",
    "life_rate_fit",
    "note_cause_classifier",
    "premium_forecast",
    "retro_credit_risk",
    "subscriber_match_model",
]
