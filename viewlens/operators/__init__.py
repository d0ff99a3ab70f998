"""DataFrame-in, DataFrame-out operators: cleaning, audience reach, suspicion rules, market wealth, segments."""
