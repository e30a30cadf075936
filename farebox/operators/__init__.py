"""DataFrame -> DataFrame operators: cleaning, profiling, analytics and turnstile modelling."""
