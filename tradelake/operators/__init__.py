"""DataFrame-to-DataFrame operators: merges, row rules, screens, page
parsing, dividends and the task ledger."""
