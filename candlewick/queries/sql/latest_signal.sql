-- uses: recent_signals
SELECT symbol, date, bullish_count, bearish_count, composite_signal, signal_strength,
    MAP {'strong_buy': 'Strong Buy', 'buy': 'Buy', 'neutral': 'Neutral', 'sell': 'Sell', 'strong_sell': 'Strong Sell'}
        [composite_signal] AS signal_label
FROM recent_signals
WHERE age = 1
