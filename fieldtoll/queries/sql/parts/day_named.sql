try_strptime(array_to_string({value}, '/'), '%B/%d/%Y')::DATE
