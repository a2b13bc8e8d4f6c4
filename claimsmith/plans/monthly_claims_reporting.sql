-- One monthly reporting run returns the payer report built on that run's claim metrics.
<<payer_metrics>>
