upper($trimmed({value}))
