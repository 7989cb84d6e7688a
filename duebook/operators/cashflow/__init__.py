"""Cash flow analyses of the loan book: arrears, collections, future receivables and exposure."""
